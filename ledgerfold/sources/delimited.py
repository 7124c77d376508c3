"""Read and write delimited files for bulk loaders: UTF-8, no header, LF-terminated records.

Files are written to a hidden temporary folder that is renamed on completion. An interrupted export
therefore exposes no partial output and can be rerun, and a completed one is never overwritten.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, pmod, raise_error, when
from pyspark.sql.types import AtomicType, StructField, StructType

from ledgerfold.functions.delimited import DEFAULT_DIALECT, Dialect
from ledgerfold.functions.identifiers import quoted
from ledgerfold.schemas import TEXT, schema_of
from ledgerfold.sources.journal import (
    as_pattern,
    qualify_path,
    glob_paths,
    rename_folder,
)

# Maximum records per output file, which keeps file size bounded as the table grows.
RECORDS_PER_FILE = 1_000_000


def write_lines(
    lines: DataFrame,
    folder: str,
    shards: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the records in the ``line`` column to ``folder``. Raises FileExistsError if it exists.

    A positive ``shards`` repartitions the records evenly into that many partitions; otherwise
    there is no shuffle. A record is never split across files.
    """
    spark = lines.sparkSession
    if glob_paths(spark, as_pattern(folder)):
        raise FileExistsError(f"{folder} exists already")
    records = lines.select("line")
    if shards > 0:
        records = records.repartition(shards)
    temp_path = _new_temp_path(qualify_path(spark, folder).rpartition("/")[0])
    records.write.option("maxRecordsPerFile", records_per_file).text(
        temp_path, lineSep="\n"
    )
    rename_folder(spark, temp_path, folder)


def write_partitioned_lines(
    lines: DataFrame,
    column: str,
    folder: str,
    shards: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the records in one pass, partitioned by ``column`` into ``column=VALUE`` subfolders.

    Existing partitions are skipped, so a restart writes only the missing ones.
    A positive ``shards`` distributes each partition's records across that many tasks.
    """
    spark = lines.sparkSession
    existing_values = [
        path.rpartition("=")[2]
        for path in list_partition_folders(spark, folder, column)
    ]
    records = lines.where(~col(column).cast("string").isin(existing_values)).select(
        column, "line"
    )
    if shards > 0:
        num_partitions = max(
            shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_id = pmod(F.hash(column), lit(num_partitions)) + pmod(
            F.hash("line"), lit(shards)
        )
        records = records.repartitionById(num_partitions, partition_id % num_partitions)
    else:
        records = records.hint("rebalance", column)
    temp_path = _new_temp_path(folder)
    writer = records.write.partitionBy(column).option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(temp_path, lineSep="\n")
    for partition_path in list_partition_folders(spark, temp_path, column):
        rename_folder(
            spark, partition_path, f"{folder}/{partition_path.rpartition('/')[2]}"
        )


def list_partition_folders(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the partition folders completed by ``write_partitioned_lines``, sorted by name."""
    return glob_paths(spark, f"{as_pattern(folder)}/{column}=*")


def next_available_path(spark: SparkSession, folder: str) -> str:
    """Return the first unused path among ``folder``, ``folder_2``, ``folder_3`` and so on."""
    candidate, suffix = folder, 1
    while glob_paths(spark, as_pattern(candidate)):
        suffix += 1
        candidate = f"{folder}_{suffix}"
    return candidate


def _new_temp_path(parent: str) -> str:
    return f"{parent}/_draft-{uuid.uuid4().hex}"


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the delimited files in ``folder`` with the given ``schema``, one task per file.

    Fields may contain line breaks and are not trimmed. The null token is parsed as null, whether
    quoted or not. A byte order mark at the start of a file is skipped.
    """
    if len(schema) < 2:
        raise ValueError(
            "Records need two fields or more: a lone empty one would be skipped"
        )
    if dialect.escape != dialect.quote:
        raise ValueError(
            "Files can be read back only if quotes are doubled: any other escape character is"
            " not escaped itself, so a value that ends in it would hide its closing quote"
        )
    raw_df = spark.read.csv(
        as_pattern(folder),
        schema=schema_of(**dict.fromkeys(schema.names, TEXT)),
        sep=dialect.delimiter.replace("\\", "\\\\"),
        quote=dialect.quote,
        escape=dialect.escape,
        # If unset, this defaults to NUL, which is then dropped from values that contain quotes.
        charToEscapeQuoteEscaping=dialect.quote,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
    )

    def parse_field(field: StructField) -> Column:
        # Spark reads an empty field as null, but in this format it represents an empty string.
        text = coalesce(quoted(field.name), lit(""))
        text = nullif(text, lit(dialect.null_token))
        if not isinstance(field.dataType, AtomicType):
            error_message = lit(
                f"Column {field.name} has no delimited form, and has to be null"
            )
            text = when(text.isNotNull(), raise_error(error_message))
        return text.cast(field.dataType).alias(field.name)

    return raw_df.select(*map(parse_field, schema.fields))
