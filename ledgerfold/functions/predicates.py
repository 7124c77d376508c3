"""Validation and sampling predicates that select staging rows for a refresh."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from ledgerfold.functions.periods import DateRange
from ledgerfold.schemas import CATEGORY, MERCHANT_NUMBER, POSTED_DATE

# Sentinel values the feed uses for an unknown merchant number or category.
UNKNOWN_MERCHANT = "000000000000000"
UNKNOWN_CATEGORY = "0000"

ACCEPTED = "accepted"


def is_valid() -> Column:
    """Check whether a row has a known merchant and category. Never null; values are not trimmed."""
    merchant = col(MERCHANT_NUMBER)
    category = col(CATEGORY)
    has_merchant = merchant.isNotNull() & (merchant != UNKNOWN_MERCHANT)
    has_category = category.isNotNull() & (category != UNKNOWN_CATEGORY)
    return has_merchant & has_category


def known_merchant_number() -> Column:
    """Return the merchant number, or null if it is empty or the unknown-merchant sentinel."""
    merchant_number = col(MERCHANT_NUMBER)
    return when(~merchant_number.isin("", UNKNOWN_MERCHANT), merchant_number)


def staging_status(date_range: DateRange | None = None) -> Column:
    """Return a row's first matching rejection reason, or ``accepted``.

    Posted dates are validated only if ``date_range`` is provided.
    """
    status = (
        when(isnull(MERCHANT_NUMBER), "null_merchant")
        .when(col(MERCHANT_NUMBER) == UNKNOWN_MERCHANT, "zero_merchant")
        .when(isnull(CATEGORY), "null_category")
        .when(col(CATEGORY) == UNKNOWN_CATEGORY, "zero_category")
    )
    if date_range is not None:
        status = status.when(isnull(POSTED_DATE), "null_date")
        status = status.when(~date_range.holds(POSTED_DATE), "out_of_range")
    return status.otherwise(ACCEPTED)


def in_sample(key: Column | str, fraction: float, seed: int) -> Column:
    """Sample ``fraction`` of all keys by hash, deterministically across tables and runs."""
    if not 0 < fraction <= 1:
        raise ValueError(f"A sample fraction lies in (0, 1], not {fraction}")
    hash_threshold = int(fraction * 2**64) - 2**63 - 1
    return xxhash64(lit(seed), key) <= hash_threshold
