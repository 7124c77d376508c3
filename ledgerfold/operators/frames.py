"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row without a join."""
    union_df = union_by_name(single_row_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from dictionaries, using Arrow to avoid starting a Python worker."""
    table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
