"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.operators.frames import create_small_dataframe

# Fixed current date for tests, matching the one in the jobs' SQL.
RUN_DATE = date(2027, 1, 15)

# Exercise large-data code paths on small inputs: many tasks per shuffle and no automatic broadcast.
FIXED_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_folder(name: str) -> str:
    """Return the directory of a sample dataset, such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_rows(
    path: Path, rows: Iterable[Mapping[str, object]], schema: StructType
) -> None:
    """Write dict rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails the task when evaluated."""
    error_expr = raise_error(lit("made-up failure"))
    return df.withColumn(column, error_expr.cast(df.schema[column].dataType))


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_columns`` (default: all columns), nulls first."""
    return collect_rows(df.orderBy(*(sort_columns or df.columns)))


def row_counts(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(data))


def collect_values(df: DataFrame, column: Column | str) -> list:
    """Collect a single column or expression as a list."""
    return df.select(column).toArrow()[0].to_pylist()


def get_file_mtimes(folder: str | Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each matching file under ``folder``."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob(pattern)
        if file.is_file()
    }


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = query(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = row_counts(actual)
    expected_rows = row_counts(expected)
    missing = expected_rows - actual_rows
    unexpected = actual_rows - expected_rows
    assert not missing and not unexpected, (
        f"{missing.total()} rows are missing, such as {list(missing)[:2]};"
        f" {unexpected.total()} are unexpected, such as {list(unexpected)[:2]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the full, formatted physical plan for ``df``."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
