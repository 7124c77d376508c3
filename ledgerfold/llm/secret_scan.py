"""Detect secrets by known formats and by the Shannon entropy of candidate strings.

All logic is built from per-row column expressions, so it needs no shuffle or Python worker.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from ledgerfold.llm.corpus import doc_id, text_or_empty
from ledgerfold.llm.spans import sort_spans, let, mask_spans, find_matches

# Sliding window size in characters. Shorter strings are skipped by the entropy check.
ENTROPY_WINDOW = 20

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]++)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_RUN_PATTERN = "[0-9a-f]{16,}"


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and its entropy threshold, in bits per character."""

    name: str
    alphabet: str
    min_bits: float


# Ordered from narrowest to widest alphabet. A window's entropy is at most log2(20) = 4.32 bits.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 3.0),
    CharacterClass("base32", string.ascii_uppercase + string.digits + "=", 3.4),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_=-", 3.7),
)

# High-entropy false positives. Unanchored patterns match anywhere in the candidate.
ALLOW_LIST = (
    # Plain numbers and UUIDs.
    r"^[0-9/_-]++$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Single-case or camel-case words, optionally joined into paths, slugs and constants.
    r"^(?:(?:[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}+(?:[/_=+-]++|$)|[/_=+-]++)++$",
    r"^(?:[A-Z]{0,5}+[a-z]{2,}+[0-9]{0,4}+|[/_=+-]++[0-9]*+)++[A-Z]{0,5}+$",
    # Placeholders and sequential characters.
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|x{6}|abcdefgh|01234567",
    # Public integrity hashes of packages and scripts.
    r"^sha(1|256|384|512)-",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = ENTROPY_WINDOW,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``, ``bits``).

    The known formats ``assign``, ``access`` and ``hex`` are always reported, with null ``bits``.
    In addition, any run of ``window`` or more characters from the widest class is scored against
    the narrowest class that contains it. If its peak entropy reaches that class's threshold and no
    ``allow_list`` pattern matches, it is reported with a kind such as ``random_base64``.

    Spans are sorted by start, with ties broken by the order of the kinds above. Null or empty text
    has no spans. Texts are never truncated, and duplicate rows are processed independently.
    Empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        doc_id(), _detect_spans(classes, allow_list, window).alias("spans")
    )


def mask_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = ENTROPY_WINDOW,
) -> DataFrame:
    """Replace every span detected by ``find_secrets`` with a tag such as ``[ACCESS]``.

    Overlapping spans are merged and take the tag of the first. No rows are dropped, null text
    stays null, and other columns are returned unchanged.
    """
    return docs.withColumn(
        "text", mask_spans(col("text"), _detect_spans(classes, allow_list, window))
    )


def _detect_spans(
    classes: Sequence[CharacterClass], allow_list: Sequence[str], window: int
) -> Column:
    text = text_or_empty()
    assignments = F.filter(
        find_matches(
            text, _ASSIGNMENT_PATTERN, text.contains("=") | text.contains(":")
        ),
        lambda m: length(regexp_extract(m["value"], _ASSIGNMENT_PATTERN, 1))
        >= _MIN_ASSIGNED_LENGTH,
    )
    spans = [
        _known_format_spans("assign", assignments),
        _known_format_spans(
            "access", find_matches(text, _ACCESS_KEY_PATTERN, text.contains("AKIA"))
        ),
        _known_format_spans("hex", find_matches(text, _HEX_RUN_PATTERN)),
        _high_entropy_spans(text, classes, allow_list, window),
    ]
    return sort_spans(spans)


def peak_entropy(value: Column, alphabet: str, window: int = ENTROPY_WINDOW) -> Column:
    """Return the peak sliding-window entropy, in bits per character, of a string over ``alphabet``.

    With counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. Advancing by one
    character changes two counts, so only those two terms of the sum (``bias``) are updated.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit(
        [after - before for before, after in zip(terms, terms[1:], strict=False)]
    )

    def build_state(counts: Column, bias: Column, least_bias: Column) -> Column:
        return struct(
            counts.alias("counts"), bias.alias("bias"), least_bias.alias("least_bias")
        )

    def find_least_bias(symbols: Column) -> Column:
        def slide_window(state: Column, pos: Column) -> Column:
            incoming = get(symbols, pos)
            outgoing = coalesce(get(symbols, pos - window), lit(-1))
            counts = transform(
                state["counts"],
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            added = get(term_deltas, get(state["counts"], incoming))
            removed = coalesce(
                get(term_deltas, get(state["counts"], outgoing) - 1), lit(0.0)
            )
            bias = state["bias"] + when(incoming == outgoing, 0.0).otherwise(
                added - removed
            )
            least_bias = least(state["least_bias"], when(pos >= window - 1, bias))
            return build_state(counts, bias, least_bias)

        initial = build_state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None))
        initial = initial.cast(
            "struct<counts: array<int>, bias: double, least_bias: double>"
        )
        positions = sequence(lit(0), size(symbols) - 1)
        return aggregate(
            positions, initial, slide_window, lambda state: state["least_bias"]
        )

    symbols = transform(
        split(value, ""), lambda char: position(char, lit(alphabet)) - 1
    )
    return F.round(math.log2(window) - let(symbols, find_least_bias) / window, 6)


def _build_span(kind: str, match: Column, bits: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(lit(kind).alias("kind"), start, end, bits.alias("bits"))


def _known_format_spans(kind: str, matches: Column) -> Column:
    return transform(
        matches, lambda match: _build_span(kind, match, lit(None).cast("double"))
    )


def _high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    window: int,
) -> Column:
    def span_if_high_entropy(match: Column, charset: CharacterClass) -> Column:
        return let(
            peak_entropy(match["value"], charset.alphabet, window),
            lambda bits: when(
                bits >= charset.min_bits,
                _build_span(f"random_{charset.name}", match, bits),
            ),
        )

    def classify_candidate(match: Column) -> Column:
        span = span_if_high_entropy(match, classes[-1])
        for charset in reversed(classes[:-1]):
            in_alphabet = match["value"].rlike(f"^[{re.escape(charset.alphabet)}]++$")
            span = when(in_alphabet, span_if_high_entropy(match, charset)).otherwise(
                span
            )
        return span

    # Allow "=" only as trailing padding; elsewhere it separates a name from its value.
    char_pattern = f"[{re.escape(classes[-1].alphabet.replace('=', ''))}]"
    padding = "={0,2}" if "=" in classes[-1].alphabet else ""
    candidates = find_matches(
        text, f"(?<!{char_pattern}){char_pattern}{{{window},}}+{padding}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    return F.filter(
        transform(candidates, classify_candidate), lambda span: span.isNotNull()
    )
