"""Conform incoming DataFrames to a table's schema by column name, never by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, StringType, StructField, StructType

from ledgerfold.functions.identifiers import quoted


def resolve_column_names(schema: StructType, names: Sequence[str]) -> list[str]:
    """Resolve ``names`` case-insensitively to the column names in ``schema``.

    Raises ValueError for unknown names, so a misspelled column cannot cause silent data loss.
    """
    canonical_names = {name.lower(): name for name in schema.names}
    unknown = [name for name in names if name.lower() not in canonical_names]
    if unknown:
        raise ValueError(f"The table has no column named {', '.join(unknown)}")
    return [canonical_names[name.lower()] for name in names]


def replace_null_types(schema: StructType) -> StructType:
    """Convert top-level ``NullType`` fields, which cannot hold values, to ``StringType``."""
    return StructType(
        [
            StructField(f.name, StringType()) if f.dataType == NullType() else f
            for f in schema
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    target_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes == target_dtypes:
        return df
    source_cols = dict(
        zip(
            resolve_column_names(schema, df.columns),
            map(quoted, df.columns),
            strict=True,
        )
    )
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(name, 'NULL')} AS {dtype}) AS {quoted(name)}"
            for name, dtype in target_dtypes
        )
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``conform_to_schema``, but without adding columns that are missing from ``df``."""
    present_cols = resolve_column_names(schema, df.columns)
    return conform_to_schema(
        df, StructType([field for field in schema if field.name in present_cols])
    )
