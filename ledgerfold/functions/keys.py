"""Composite keys built from merchant attributes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    transform,
    upper,
    when,
)

from ledgerfold.functions.text import contains_any, squeeze_white_space
from ledgerfold.schemas import ATTRIBUTES

SEPARATOR = "|"


def party_key(columns: Sequence[str] = ATTRIBUTES) -> Column:
    """Build the current key by concatenating non-null values with ``|``.

    The key is never null, but collisions are possible because nulls are skipped and values may
    contain the separator.
    """
    return concat_ws(SEPARATOR, *columns)


def legacy_key(columns: Sequence[str] = ATTRIBUTES) -> Column:
    """Build the legacy key by concatenating values with no separator, treating nulls as empty."""
    return concat_ws("", *columns)


def collision_free_key(columns: Sequence[str] = ATTRIBUTES) -> Column:
    r"""Build a unique key per tuple by escaping ``\`` and ``|`` and encoding null as ``\N``."""

    def escape_column(name: str) -> Column:
        value = replace(name, lit("\\"), lit("\\\\"))
        value = replace(value, lit(SEPARATOR), lit("\\" + SEPARATOR))
        return coalesce(value, lit(r"\N"))

    return concat_ws(SEPARATOR, *map(escape_column, columns))


def normalized_key(columns: Sequence[str] = ATTRIBUTES) -> Column:
    """Build an uppercase key with whitespace normalized and blank values skipped."""
    key = party_key(columns)
    cleaned_key = concat_ws(SEPARATOR, transform(array(*columns), squeeze_white_space))
    # Few keys have blank values or irregular whitespace. Checking the whole key once avoids
    # running a regex per attribute on the rest.
    padded_key = concat(lit(SEPARATOR), key, lit(SEPARATOR))
    needs_cleaning = contains_any(
        padded_key, ["||", "| ", " |", "  ", "\t", "\r", "\n"]
    )
    return upper(when(needs_cleaning, cleaned_key).otherwise(key))
