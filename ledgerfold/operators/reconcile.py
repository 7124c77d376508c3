"""Reconcile tables: a target against staging, a copy against its source, or two targets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.identifiers import quoted
from ledgerfold.operators.frames import concat_columns
from ledgerfold.operators.rollup import control_totals, valid_transactions_with_party_id
from ledgerfold.schemas import GRAND_TOTAL, PARTY_ID


def target_totals(merchants: DataFrame) -> DataFrame:
    """Return one row with the target's row count, amount and transaction totals, and date range."""
    return merchants.agg(
        count("*").alias("tgt_rows"),
        F.sum("total_usd_amount").alias("tgt_total_usd"),
        F.sum("total_tnx_count").alias("tgt_total_tnx"),
        F.min("first_occur_date").alias("min_first_occur"),
        F.max("last_tnx_date").alias("max_last_tnx"),
    )


def expected_totals(transactions: DataFrame) -> DataFrame:
    """Return one row with the party count, amount and transaction count of valid staging rows."""
    party_totals = (
        valid_transactions_with_party_id(transactions)
        .groupBy(PARTY_ID)
        .agg(*control_totals())
    )
    return party_totals.agg(
        count("*").alias("expected_rows"),
        F.sum("total_usd_amount").alias("expected_total_usd"),
        sum_counts("row_count").alias("expected_total_tnx"),
    )


def validate_totals(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return one row with the target and expected totals, their deltas, and a ``passed`` flag.

    Validation passes when all deltas are 0.
    """

    def compute_delta(actual: str, expected: str) -> Column:
        return coalesce(actual, lit(0)) - coalesce(expected, lit(0))

    deltas = {
        "delta_rows": compute_delta("tgt_rows", "expected_rows"),
        "delta_usd": compute_delta("tgt_total_usd", "expected_total_usd").cast(
            GRAND_TOTAL
        ),
        "delta_tnx": compute_delta("tgt_total_tnx", "expected_total_tnx"),
    }
    return (
        concat_columns(target_totals(merchants), expected_totals(transactions))
        .withColumns(deltas)
        .withColumn(
            "passed", expr("delta_rows = 0 AND delta_usd = 0 AND delta_tnx = 0")
        )
    )


def verify_copy(
    source: DataFrame, copy: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare two tables as multisets of rows and count the differences by ``group_cols``.

    Both sides are counted in one aggregation over all columns. This avoids a join and the risk of
    hash collisions, and duplicates are combined before the shuffle.
    """
    tagged = source.withColumn("_in_source", lit(True)).unionByName(
        copy.withColumn("_in_source", lit(False))
    )
    row_counts = tagged.groupBy(*map(quoted, source.columns)).agg(
        count_if("_in_source").alias("_source"),
        count_if(~col("_in_source")).alias("_copy"),
    )
    count_delta = col("_source") - col("_copy")
    return (
        row_counts.groupBy(*group_cols)
        .agg(
            sum_counts("_source").alias("source_rows"),
            sum_counts("_copy").alias("copy_rows"),
            sum_counts(count_delta, count_delta > 0).alias("missing_rows"),
            sum_counts(-count_delta, count_delta < 0).alias("extra_rows"),
        )
        .withColumn("is_equal", expr("missing_rows = 0 AND extra_rows = 0"))
    )


def compare_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return ``in_left``, ``in_right`` and ``differing_columns`` for every key in either table.

    ``differing_columns`` is a comma-separated list of mismatched columns in table order, using
    null-safe comparison. It is null for keys present in only one table.
    """
    compare_cols = [name for name in left.columns if name not in (*keys, *ignore)]
    mismatches = [
        when(expr(f"lhs.{quoted(name)} IS DISTINCT FROM rhs.{quoted(name)}"), name)
        for name in compare_cols
    ]
    joined = (
        left.withColumn("_present", lit(True))
        .alias("lhs")
        .join(right.withColumn("_present", lit(True)).alias("rhs"), list(keys), "full")
    )
    in_left = isnotnull("lhs._present")
    in_right = isnotnull("rhs._present")
    return joined.select(
        *keys,
        in_left.alias("in_left"),
        in_right.alias("in_right"),
        when(in_left & in_right, concat_ws(",", *mismatches)).alias(
            "differing_columns"
        ),
    )
