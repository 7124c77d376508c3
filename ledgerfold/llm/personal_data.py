"""Find and mask personal data: patterns propose, checksums confirm, nearby words adjust the score.

Everything is a column expression over a single row, so there is no shuffle and no Python worker.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from ledgerfold.llm import checksums
from ledgerfold.llm.corpus import doc_id, text_or_empty
from ledgerfold.llm.spans import (
    encode_utf32,
    sort_spans,
    let,
    mask_spans,
    find_matches,
    utf32_substring,
)

MIN_SCORE = 0.5

# Context size in characters on each side of a span, and the score adjustments for context words.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, -0.2

# Words that suggest a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "build|invoice|isbn|order|part|release|serial|sku|tracking|version"
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of ``pattern`` that ``validator`` accepts starts with ``score``. One of the
    ``supporting_words`` nearby raises it. ``marker`` is a text that every match contains; without
    one, every match must contain a digit. Texts that lack it are not searched.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: str
    validator: Callable[[Column], Column] | None = None
    marker: str | None = None


# The lookbehinds and possessive quantifiers do not change what matches. They keep search time
# linear and stack depth constant on very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact|correo|courriel|e-?mail|mailto",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        "address|client|host|ip|server",
        checksums.is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.7,
        "amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa",
        checksums.is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "call|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
        checksums.is_phone_number,
        marker="+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){0,5}"
        r"(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)\b",
        0.8,
        "account|bank|compte|cuenta|iban|konto",
        checksums.is_iban,
    ),
    # The remaining patterns are prone to false positives, so they need a supporting word.
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "social security|ssn",
        checksums.is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        0.3,
        "aba|routing",
        checksums.is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        "call|cell|fax|mobile|phone|tel|telephone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``score``).

    Spans are sorted by start, with ties in the order of ``recognizers``. Spans of the same kind
    never overlap, and a match that fails validation is not rescanned. A null or empty text has no
    spans. Texts are never truncated, and duplicate rows are processed independently.
    Empty input returns no rows, and other columns are ignored.
    """
    return docs.select(doc_id(), _detect_spans(recognizers, min_score).alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by tags such as ``[EMAIL]``.

    No row is dropped, and a null text stays null.
    """
    return docs.withColumn(
        "text", mask_spans(col("text"), _detect_spans(recognizers, min_score))
    )


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    def run_recognizers(has_digit: Column) -> Column:
        return sort_spans(
            [_scored_spans(recognizer, has_digit) for recognizer in recognizers]
        )

    spans = let(text_or_empty().rlike("[0-9]"), run_recognizers)
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _scored_spans(recognizer: Recognizer, has_digit: Column) -> Column:
    prefilter = (
        text_or_empty().contains(recognizer.marker) if recognizer.marker else has_digit
    )
    matches = find_matches(text_or_empty(), recognizer.pattern, prefilter)
    if recognizer.validator:
        matches = F.filter(matches, lambda match: recognizer.validator(match["value"]))

    def build_spans(valid_matches: Column, utf32_text: Column) -> Column:
        return transform(
            valid_matches,
            lambda match: struct(
                lit(recognizer.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                _score_match(recognizer, match, utf32_text).alias("score"),
            ),
        )

    def score_with_context(valid_matches: Column) -> Column:
        encoded = when(size(valid_matches) > 0, encode_utf32(text_or_empty()))
        return let(encoded, lambda utf32_text: build_spans(valid_matches, utf32_text))

    return let(matches, score_with_context)


def _score_match(recognizer: Recognizer, match: Column, utf32_text: Column) -> Column:
    start, end = match["start"], match["end"]
    before = utf32_substring(
        utf32_text, greatest(start - CONTEXT_BEFORE, lit(0)), start
    )
    context = concat_ws(
        " ", before, utf32_substring(utf32_text, end, end + CONTEXT_AFTER)
    )

    def score_context(words: str, weight: float) -> Column:
        return when(context.rlike(rf"(?iU)\b(?:{words})\b"), weight).otherwise(0.0)

    adjustment = score_context(recognizer.supporting_words, SUPPORT) + score_context(
        NEGATIVE_CONTEXT_WORDS, DOUBT
    )
    return F.round(least(adjustment + recognizer.score, lit(1.0)), 2)
