"""Text cleansing for merchant names and locations in card feeds."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Legal entity suffixes, which do not help identify a company.
LEGAL_FORMS = ("co", "corp", "gmbh", "inc", "llc", "ltd", "plc")

# A payment processor prefix, as in "WEB*CORNER CAFE".
_PROCESSOR_PREFIX = r"^[^\s*]{1,8} ?\*"
# An outlet number, department or payment reference, and everything after it.
_OUTLET_SUFFIX = r"(?is)(?<=.)(#|,|\bref \d).*"
_PUNCTUATION = r"[^\p{L}\p{M}\p{N}&'-]+"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings``. Much cheaper per row than a regex."""
    return reduce(operator.or_, map(text.contains, substrings))


def squeeze_white_space(text: Column | str) -> Column:
    """Collapse runs of space, tab, CR and LF to one space and trim; null if the result is empty."""
    return null_if_empty(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def normalize_nfc(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC in the JVM, using the ICU library bundled with Spark."""
    use_compatibility_form = lit(False)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, use_compatibility_form
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, normalized).otherwise(text)


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase runs of letters."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def clean_company_name(merchant_name: Column | str) -> Column:
    """Strip the processor prefix, outlet suffix and extra punctuation from a merchant name."""
    name = regexp_replace(trim(merchant_name), _PROCESSOR_PREFIX, "")
    name = regexp_replace(name, _OUTLET_SUFFIX, "")
    return null_if_empty(trim(regexp_replace(name, _PUNCTUATION, " ")))


def company_words(merchant_name: Column | str) -> Column:
    """Return the distinct words of the cleaned company name, brand first, excluding legal forms."""
    legal_forms = array(*map(lit, LEGAL_FORMS))
    return array_except(words(clean_company_name(merchant_name)), legal_forms)


def initials(name_words: Column | str) -> Column:
    """Return the uppercase initials of an array of words; null if there are none."""
    letters = transform(name_words, lambda word: substring(word, 1, 1))
    return null_if_empty(upper(array_join(letters, "")))
