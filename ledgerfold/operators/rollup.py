"""Aggregate transactions into the five rollup metrics.

Spark counts distinct accounts in two shuffles. The first is on key and account, after map-side
aggregation, so a skewed merchant is distributed across the cluster by account. The second shuffles
one row per key and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    rank,
    when,
)

from ledgerfold.functions.keys import party_key, normalized_key
from ledgerfold.functions.periods import WINDOW_ID, WINDOW_START, DateRange, WindowPlan
from ledgerfold.functions.predicates import is_valid
from ledgerfold.functions.text import normalize_nfc
from ledgerfold.operators.merge import greatest_per_key
from ledgerfold.operators.rollup_tasks import METRIC_MERGE_FUNCTIONS, combine_batches
from ledgerfold.schemas import (
    ACCOUNT,
    ATTRIBUTES,
    PARTY_ID,
    POSTED_DATE,
    TOTAL,
    USD_AMOUNT,
)

_ADDITIVE = tuple(METRIC_MERGE_FUNCTIONS)
_PAIR_HASH = "_pair_hash"


def filter_valid_transactions(
    transactions: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return transactions with a valid merchant and category, posted in ``date_range`` if given."""
    valid_df = transactions.where(is_valid())
    return (
        valid_df
        if date_range is None
        else valid_df.where(date_range.holds(POSTED_DATE))
    )


def with_party_id(df: DataFrame) -> DataFrame:
    """Add ``party_id`` computed from the ten attributes, overwriting any existing value."""
    return df.withColumn(PARTY_ID, party_key())


def with_normalized_party_id(
    df: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Add ``normal_party_id``, a key normalized for case, whitespace and Unicode form (NFC)."""
    normalized_df = df.withColumn("normal_party_id", normalized_key(columns))
    return normalized_df.withColumn(
        "normal_party_id", normalize_nfc(col("normal_party_id"))
    )


def valid_transactions_with_party_id(
    transactions: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the valid transactions with ``party_id`` added."""
    return with_party_id(filter_valid_transactions(transactions, date_range))


def additive_metrics() -> list[Column]:
    """Return the four metrics mergeable from partial aggregates: all but distinct accounts."""
    return [
        F.sum(USD_AMOUNT).alias("total_usd_amount"),
        count("*").alias("total_tnx_count"),
        F.min(POSTED_DATE).alias("first_occur_date"),
        F.max(POSTED_DATE).alias("last_tnx_date"),
    ]


def control_totals() -> list[Column]:
    """Return the row count and amount aggregates used to reconcile a group of transactions."""
    return [count("*").alias("row_count"), F.sum(USD_AMOUNT).alias("total_usd_amount")]


def aggregate_metrics(
    transactions: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute the five metrics plus any ``extra_aggs``."""
    account_count = count_distinct(ACCOUNT).alias("counter_party_cnt")
    return transactions.groupBy(*keys).agg(
        account_count, *additive_metrics(), *extra_aggs
    )


def build_partial_aggregates(
    transactions: DataFrame, keys: Sequence[Column | str], *, by_party: bool = False
) -> DataFrame:
    """Build partial aggregates at account grain, so non-additive distinct counts merge exactly.

    With ``by_party``, a single shuffle co-locates all partials of a party and account for
    ``count_accounts``. Spark does no map-side aggregation before a repartition, so rows are
    pre-aggregated per batch: a key may then have several partials, but heavily duplicated rows
    don't overload a task.
    """
    if not by_party:
        return transactions.groupBy(*keys, ACCOUNT).agg(*additive_metrics())
    dtypes = {"total_usd_amount": TOTAL, "total_tnx_count": "bigint"}
    partials = as_partials(transactions).select(*keys, ACCOUNT, *_ADDITIVE)
    partials = partials.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    combined = partials.mapInArrow(combine_batches, partials.schema)
    return combined.withColumn(_PAIR_HASH, F.hash(party_key(), ACCOUNT)).repartition(
        _PAIR_HASH
    )


def count_accounts(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up partials built with ``by_party``, replacing the per-account rows with two counts.

    Each account is counted once per party and once per ``group_cols`` group within the party, so
    ``party_accounts`` and ``group_accounts`` sum to the exact distinct counts at those grains.
    """
    keys = partials.drop(_PAIR_HASH, ACCOUNT, *_ADDITIVE).columns
    window = Window.partitionBy(_PAIR_HASH, party_key(), ACCOUNT).orderBy(*group_cols)
    rank_cols = {
        "_place": F.row_number().over(window),
        "_group_start": rank().over(window),
    }
    has_account = isnotnull(ACCOUNT)
    row_number = col("_place")
    return (
        partials.withColumns(rank_cols)
        .groupBy(*keys)
        .agg(
            count_if(has_account & (row_number == 1)).alias("party_accounts"),
            count_if(has_account & (row_number == col("_group_start"))).alias(
                "group_accounts"
            ),
            *_merged_metrics(),
        )
    )


def as_partials(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a single-row partial aggregate."""
    return transactions.withColumns(
        {
            "total_usd_amount": col(USD_AMOUNT),
            "total_tnx_count": lit(1),
            "first_occur_date": col(POSTED_DATE),
            "last_tnx_date": col(POSTED_DATE),
        }
    )


def merge_partials(
    partials: DataFrame, keys: Sequence[str], account_count_col: str | None = None
) -> DataFrame:
    """Compute the five metrics by ``keys`` from partial aggregates at the same or a finer grain.

    For ``count_accounts`` output, ``account_count_col`` names the count to sum at this grain.
    """
    account_count = (
        F.sum(account_count_col) if account_count_col else count_distinct(ACCOUNT)
    )
    return partials.groupBy(*keys).agg(
        account_count.alias("counter_party_cnt"), *_merged_metrics()
    )


def merge_partials_with_variants(
    partials: DataFrame, key: str, variant: Column, account_count_col: str | None = None
) -> DataFrame:
    """Compute the five metrics per ``key``, plus ``variant_count`` and ``greatest_variant``.

    Null variants are not counted. The input is scanned once: a single shuffle groups it both by key
    and account, and by key and variant. Only the small aggregated result is sorted to find the
    greatest variant. With ``account_count_col`` (see ``merge_partials``), the input already has few
    rows per key.
    """
    df = partials.withColumn("variant", variant)
    if account_count_col:
        by_variant = df.repartition(key).groupBy(key, "variant")
        variants = by_variant.agg(
            F.sum(account_count_col).alias("accounts"), *_merged_metrics()
        )
    else:
        variants = _aggregate_by_variant(df, key)
    return variants.groupBy(key).agg(
        count("variant").alias("variant_count"),
        F.max("variant").alias("greatest_variant"),
        F.sum("accounts").alias("counter_party_cnt"),
        *_merged_metrics(),
    )


def _aggregate_by_variant(partials: DataFrame, key: str) -> DataFrame:
    """Aggregate by key and ``variant``, with metrics and ``accounts`` that are additive per key."""
    by_account = [key, ACCOUNT]
    by_variant = [key, "variant"]
    groups = partials.groupingSets(
        [by_account, by_variant], key, ACCOUNT, "variant"
    ).agg(*_merged_metrics(), grouping(ACCOUNT).cast("boolean").alias("is_variant"))
    return (
        groups.withColumns(
            {name: when(col("is_variant"), col(name)) for name in _ADDITIVE}
        )
        .groupBy(*by_variant)
        .agg(count(ACCOUNT).alias("accounts"), *_merged_metrics())
    )


def _merged_metrics() -> list[Column]:
    return [
        F.sum("total_usd_amount").cast(TOTAL).alias("total_usd_amount"),
        F.sum("total_tnx_count").alias("total_tnx_count"),
        F.min("first_occur_date").alias("first_occur_date"),
        F.max("last_tnx_date").alias("last_tnx_date"),
    ]


def merchant_summaries(transactions: DataFrame, date_range: DateRange) -> DataFrame:
    """Aggregate the valid transactions posted in ``date_range`` to one row per attribute tuple.

    The key is built after the aggregation, so it is computed once per merchant and not shuffled.
    """
    return with_party_id(
        aggregate_metrics(
            filter_valid_transactions(transactions, date_range), ATTRIBUTES
        )
    )


def summarise_by_window(transactions: DataFrame, windows: WindowPlan) -> DataFrame:
    """Aggregate to one row per window and attribute tuple, covering all windows in one scan."""
    start = windows.start_of(POSTED_DATE).alias(WINDOW_START)
    summaries = aggregate_metrics(
        filter_valid_transactions(transactions, windows.covered), [start, *ATTRIBUTES]
    )
    return with_party_id(summaries).withColumn(
        WINDOW_ID, windows.number_of(WINDOW_START)
    )


def deduplicate_by_party(summaries: DataFrame) -> DataFrame:
    """Keep one summary per ``party_id``, choosing the greatest attribute tuple on key collision."""
    return greatest_per_key(summaries, [PARTY_ID], ATTRIBUTES)


def count_rows_per_day(transactions: DataFrame) -> DataFrame:
    """Return ``row_count`` per posted ``day``, including the null day.

    The result size is bounded by the number of calendar days.
    """
    day = col(POSTED_DATE).alias("day")
    return transactions.groupBy(day).agg(count("*").alias("row_count"))
