"""Merge incoming rows into a keyed table: deduplicate, upsert, update and fill nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lit,
    raise_error,
    row_number,
    unix_date,
)

from ledgerfold.functions.identifiers import quoted
from ledgerfold.operators.conform import (
    align_to_schema,
    conform_to_schema,
    resolve_column_names,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order.

    Spark applies the rank limit in every task before the shuffle, so a hot key shuffles only one
    row per task.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key, sorting the ``order_by`` columns descending with nulls last."""
    return first_per_key(df, keys, [desc(quoted(name)) for name in order_by])


def require_non_null_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy check to ``df`` that fails the job if a key column contains a null."""

    def assert_not_null(name: str) -> Column:
        return coalesce(
            quoted(name), raise_error(lit(f"Key column {name} holds a null"))
        )

    return df.withColumns({name: assert_not_null(name) for name in keys})


def anti_join(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``target``, with the key columns first."""
    return df.join(target, list(keys), "left_anti")


def changed_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the source rows whose key is not in ``target`` or whose ``compare_cols`` differ."""
    key_conditions = [f"new.{name} = old.{name}" for name in map(quoted, keys)]
    value_conditions = [
        f"new.{name} <=> old.{name}" for name in map(quoted, compare_cols)
    ]
    is_unchanged = expr(" AND ".join([*key_conditions, *value_conditions]))
    return source.alias("new").join(target.alias("old"), is_unchanged, "left_anti")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Return ``target`` with matched rows replaced from ``source`` and new rows inserted.

    ``source`` must have one row per key, and its nulls overwrite existing values. Target columns
    missing from it become null, or keep their values with ``keep_other_columns``. Unmatched target
    rows are unchanged. ``source`` is read twice, so it should be materialized. Spark then knows its
    size and can broadcast a small source without shuffling the target.
    """
    source = align_to_schema(source, target.schema)
    keys = resolve_column_names(target.schema, keys)
    if keep_other_columns:
        update_cols = [name for name in source.columns if name not in keys]
        existing_rows = update_matched(target, source, keys, overwrite=update_cols)
        source = anti_join(source, target, keys)
    else:
        existing_rows = anti_join(target, source, keys)
    return conform_to_schema(source, target.schema).unionByName(existing_rows)


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    overwrite: Sequence[str] = (),
    fill: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` updated from the ``source`` rows with matching keys, without inserting.

    The ``overwrite`` columns take the source value even if it is null. The ``fill`` columns take
    it only where the target value is null.
    """

    def build_update_expr(name: str) -> str:
        column = quoted(name)
        if name in overwrite:
            return f"IF(new._matched, new.{column}, old.{column}) AS {column}"
        if name in fill:
            return f"COALESCE(old.{column}, new.{column}) AS {column}"
        return column

    updates = source.select(
        *map(quoted, [*keys, *overwrite, *fill]), lit(True).alias("_matched")
    )
    joined = target.alias("old").join(updates.alias("new"), list(keys), "left")
    return joined.selectExpr(*map(build_update_expr, target.columns))


def is_unprocessed(target: DataFrame, date_col: str) -> Column:
    """Return a predicate that tests whether ``date_col`` is ``NOT IN`` the target's dates.

    As in SQL, no row matches if the target's dates include a null. The distinct dates are collected
    to the driver; their number is bounded by the number of calendar days.
    """
    epoch_day = unix_date(date_col)
    return ~epoch_day.isin(
        [day for (day,) in target.select(epoch_day).distinct().collect()]
    )


def filter_unprocessed_dates(
    df: DataFrame, target: DataFrame, date_col: str
) -> DataFrame:
    """Return the rows whose ``date_col`` value is not in the target; see ``is_unprocessed``."""
    return df.where(is_unprocessed(target, date_col))
