"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Ann walks 5 km" and "Raj Patel walks twelve miles" both become "<name> walks <number> <unit>".
Case, punctuation and whitespace are ignored. Name detection relies on capitalization, so each text
is also tokenized literally to match copies that differ only in case.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerfold.llm.blocks import (
    hash_byte_strings,
    look_up,
    mix64,
    prefix_sums,
    find_runs,
    span_hashes,
)

# Token kinds. Pronouns change along with names, so they also get a placeholder.
WORD, PRONOUN, NUMBER, UNIT, NAME = range(5)

PRONOUNS = "he she him her his hers himself herself".split()

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of currency, length, mass, volume, time, etc. Each also matches with a plural "s".
UNITS = """
    $ € £ ¥ ₹ % ° percent dollar euro pound cent penny yen rupee usd eur gbp
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mph kph acre hectare
    mg g kg milligram gram kilogram ton tonne ounce oz lb
    ml milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year degree celsius fahrenheit watt volt joule calorie
""".split()

# Common sentence-initial words that must not be treated as names when capitalized.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate compute each every find for from given how if
    in is it let now of on so solve suppose that the their then there these they this to we what
    when where which while who why with you
""".split()

_OUTSIDE, _LETTER, _CAPITAL, _DIGIT, _ALONE = range(5)


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    is_ideograph = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    if is_ideograph or category == "Sc" or character in "%°":
        return _ALONE
    if category[0] == "N":
        return _DIGIT
    if category[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    return _OUTSIDE


# Texts are processed as UTF-16, so these lookup tables have one entry per 16-bit code unit.
_CHARACTER_KINDS = np.array(
    [_character_kind(chr(code)) for code in range(1 << 16)], np.uint8
)
_LOWER_CASE = np.array([ord(chr(code).lower()[0]) for code in range(1 << 16)], "<u2")


def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lexicon word's hash, token kind and singular-form hash."""
    entries = [
        *((word, WORD, word) for word in SENTENCE_STARTERS),
        *((word, PRONOUN, word) for word in PRONOUNS),
        *((word, NUMBER, word) for word in NUMBER_WORDS),
        *((unit + suffix, UNIT, unit) for unit in UNITS for suffix in ("", "s")),
    ]
    words, kinds, singulars = zip(*entries, strict=True)
    return (
        hash_byte_strings(word.encode("utf-16-le") for word in words),
        np.array(kinds, np.int8),
        hash_byte_strings(word.encode("utf-16-le") for word in singulars),
    )


_LISTED_WORDS, _LISTED_KINDS, _LISTED_VALUES = _build_lexicon()
_PLACEHOLDERS = mix64(np.arange(NAME + 1))


class Tokenization(NamedTuple):
    """A block's tokens as parallel arrays: ``row``, ``kind``, and ``value`` and ``form`` hashes.

    Matching uses ``form``: the value for plain words, otherwise the placeholder for the token kind.
    """

    is_template: bool
    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray
    form: np.ndarray


def iter_tokenizations(texts: pa.Array) -> Iterator[Tokenization]:
    """Yield the literal tokenization of ``texts``, then the template tokenization."""
    encoded = [
        f"{data.decode(errors='replace')}\n".encode("utf-16-le")
        for data in texts.cast(pa.binary()).to_pylist()
    ]
    code_units = np.frombuffer(b"".join(encoded), "<u2")
    char_kinds = _CHARACTER_KINDS.take(code_units)
    offsets = prefix_sums(np.array([len(text) // 2 for text in encoded]))
    row, start, end = find_runs(
        _token_mask(code_units, char_kinds), offsets, _token_boundaries(char_kinds)
    )
    value = span_hashes(_LOWER_CASE.take(code_units).view(np.uint8), 2 * start, 2 * end)
    yield Tokenization(False, row, np.full(len(row), WORD, np.int8), value, value)

    kind = np.full(len(row), WORD, np.int8)
    kind[(char_kinds[start] == _CAPITAL) & (char_kinds[start + 1] == _LETTER)] = NAME
    kind[char_kinds[start] == _DIGIT] = NUMBER
    entry = look_up(_LISTED_WORDS, np.arange(len(_LISTED_WORDS)), value, -1)
    matched = np.flatnonzero(entry >= 0)
    value = value.copy()
    kind[matched], value[matched] = (
        _LISTED_KINDS[entry[matched]],
        _LISTED_VALUES[entry[matched]],
    )

    # Merge multi-word names ("Mary Ann") and numbers ("twenty-one") into single tokens.
    is_continuation = np.zeros(len(row), bool)
    is_continuation[1:] = (
        (kind[1:] == kind[:-1]) & (start[1:] == end[:-1] + 1) & (row[1:] == row[:-1])
    )
    run_starts = np.flatnonzero(
        ~(is_continuation & ((kind == NAME) | (kind == NUMBER)))
    )
    row = row[run_starts]
    kind = kind[run_starts]
    value = np.add.reduceat(value, run_starts)
    yield Tokenization(
        True, row, kind, value, np.where(kind == WORD, value, _PLACEHOLDERS[kind])
    )


def _token_mask(code_units: np.ndarray, char_kinds: np.ndarray) -> np.ndarray:
    """Flag token characters: letters, digits, unit symbols and separators as in 1,250.5 or 3/4."""
    in_token = char_kinds != _OUTSIDE
    is_digit = char_kinds == _DIGIT
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    in_token[between_digits[np.isin(code_units[between_digits], list(b".,:/"))]] = True
    return in_token


def _token_boundaries(char_kinds: np.ndarray) -> np.ndarray:
    """Find undelimited boundaries: around symbols and ideographs, and after the number in "5kg"."""
    standalone = np.flatnonzero(char_kinds == _ALONE)
    after_digit = np.flatnonzero(char_kinds == _DIGIT) + 1
    unit_starts = after_digit[np.isin(char_kinds[after_digit], [_LETTER, _CAPITAL])]
    return np.concatenate([standalone, standalone + 1, unit_starts])
