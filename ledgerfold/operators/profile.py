"""Compute data profiling statistics for a table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
)

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.delimited import DEFAULT_DIALECT, needs_quotes
from ledgerfold.functions.identifiers import quoted
from ledgerfold.functions.keys import SEPARATOR
from ledgerfold.operators.rollup import count_rows_per_day


def profile_columns(
    df: DataFrame, columns: list[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Return one row per column with its ``column_name``, ``ordinal`` and ``metrics``, in one scan.

    Each metric is an SQL aggregate template with ``{}`` as the placeholder for the column.
    """

    def build_metrics_struct(column: str) -> str:
        fields = (
            f"{sql.format(quoted(column))} AS {name}" for name, sql in metrics.items()
        )
        return f"struct({', '.join(fields)})"

    stats = df.selectExpr(
        f"array({', '.join(map(build_metrics_struct, columns))}) AS measured"
    )
    return stats.select(posexplode("measured").alias("position", "measures")).select(
        get(lit(columns), "position").alias("column_name"),
        (col("position") + 1).alias("ordinal"),
        "measures.*",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` along with the table's ``row_count``."""
    metrics = {"row_count": "count(*)", "null_count": "count(*) - count({})"}
    return profile_columns(df, df.columns, metrics)


def date_bounds(transactions: DataFrame) -> DataFrame:
    """Return one row with the min and max posted dates and row counts.

    The counts cover all rows and those that a half-open ``[min_dt, max_dt)`` filter would exclude.
    """
    return count_rows_per_day(transactions).agg(
        F.min("day").alias("min_dt"),
        F.max("day").alias("max_dt"),
        sum_counts("row_count").alias("valid_rows"),
        sum_counts("row_count", isnull("day")).alias("undated_rows"),
        coalesce(max_by("row_count", "day"), lit(0)).alias("rows_on_max_dt"),
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Profile each string column, counting values that contain the key separator or need quoting.

    Value frequencies are computed first. This is the only large shuffle; it gives exact distinct
    counts and lets each check run once per distinct value instead of once per row.
    """
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(
        posexplode(array(*map(quoted, columns))).alias("position", "value")
    )
    # Add a placeholder row with a null count per column, so an empty table is still profiled.
    placeholder_rows = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    value = col("value")
    return (
        unpivoted.groupBy("position", "value")
        .count()
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            sum_counts("count", value.isNull()).alias("null_count"),
            sum_counts("count", value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            sum_counts("count", value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            sum_counts("count", value.contains(SEPARATOR)).alias("separator_count"),
            sum_counts("count", needs_quotes(value)).alias("quoted_count"),
            sum_counts("count", value == DEFAULT_DIALECT.null_token).alias(
                "null_token_count"
            ),
        )
        .select(get(lit(columns), "position").alias("column_name"), "*")
        .drop("position")
    )
