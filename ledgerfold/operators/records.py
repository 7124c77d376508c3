"""Parse delimited records into typed rows, with a rejection reason for invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    get,
    isnotnull,
    isnull,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ledgerfold.functions.delimited import (
    DEFAULT_DIALECT,
    Dialect,
    decode_field,
    split_record,
    strict_cast,
)
from ledgerfold.functions.predicates import ACCEPTED
from ledgerfold.schemas import TEXT


def parse_records(
    lines: DataFrame, schema: StructType, key: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Parse the ``line`` column and append its fields as columns named and typed by ``schema``.

    Also adds two validation columns: ``verdict`` is ``malformed``, ``null_key`` or ``accepted``,
    and ``reason`` describes the first error in a rejected record. Supports streaming DataFrames.
    """
    raw_fields = split_record(col("line"), len(schema), dialect)
    decoded_fields = transform(raw_fields, lambda field: decode_field(field, dialect))
    # Spark doesn't push filters through a generator, so exploding a single element prevents a
    # downstream filter on the verdict from re-splitting the record for every field it checks.
    split_df = lines.withColumn("_texts", explode_outer(array(decoded_fields)))

    field_values = {
        name: get("_texts", position) for position, name in enumerate(schema.names)
    }
    typed_df = split_df.withColumns(
        {f.name: strict_cast(field_values[f.name], f.dataType) for f in schema}
    )

    error = when(isnull("_texts"), f"not {len(schema)} bare or wholly quoted fields")
    for field in schema:
        if field.dataType != TEXT:
            cast_failed = isnotnull(field_values[field.name]) & isnull(field.name)
            error = error.when(
                cast_failed, f"{field.name} is no {field.dataType.simpleString()}"
            )

    has_null_key = isnull(key)
    verdict = when(isnotnull("reason"), "malformed").when(has_null_key, "null_key")
    return (
        typed_df.withColumn("reason", error)
        .withColumn("verdict", verdict.otherwise(ACCEPTED))
        .withColumn("reason", coalesce("reason", when(has_null_key, f"{key} is null")))
        .drop("_texts")
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that ``parse_records`` accepted."""
    return parsed_df.where(col("verdict") == ACCEPTED).drop("line", "verdict", "reason")


def rejected_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rejected records in raw form, with their ``verdict`` and ``reason``."""
    return parsed_df.where(col("verdict") != ACCEPTED).drop(*schema.names)
