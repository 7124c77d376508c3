"""Streaming jobs that ingest incoming rows and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    year,
)

from ledgerfold.functions.predicates import ACCEPTED, is_valid, staging_status
from ledgerfold.operators.records import (
    accepted_records,
    parse_records,
    rejected_records,
)
from ledgerfold.operators.rollup import filter_valid_transactions, with_party_id
from ledgerfold.plans.defaults import merchant_target, output_table
from ledgerfold.schemas import LOAD_DATE, PARTY_ID, POSTED_DATE, SUMMARY_SCHEMA
from ledgerfold.sources.stored import StoredTable
from ledgerfold.streaming.arrivals import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    Sink,
    append_once,
    batch_metadata,
    has_batch,
    patch_once,
    read_table_stream,
    run_streams,
)
from ledgerfold.workspace import output_folder, reused


def _appending_sink(output_dir: str, name: str, df: DataFrame) -> Sink:
    table = output_table(df.sparkSession, output_dir, name).create(df.schema)
    return Sink(name, df, partial(append_once, table))


def stream_dedup_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER
) -> DataFrame:
    """Ingest valid transactions with their ``party_id``, dropping duplicates however late they are.

    Rows that differ only in load date are duplicates. The stream is stateless: the table is
    partitioned by posted month, and each batch is deduplicated against the matching months only.
    """
    output_dir = output_folder(spark, output_dir)
    stream_df = read_table_stream(spark, data_dir, "card_trans", pace)
    target = output_table(spark, output_dir, "deliveries")
    target.create(with_party_id(stream_df.drop(LOAD_DATE)).schema)
    quarantine = output_table(spark, output_dir, "invalid_deliveries")
    quarantine.create(_invalid_rows(stream_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            append_once(quarantine, _invalid_rows(batch_df), batch_id)
            if not has_batch(target, batch_id):
                _append_new_transactions(
                    target,
                    filter_valid_transactions(batch_df).drop(LOAD_DATE),
                    batch_id,
                )

    run_streams(spark, output_dir, pace, Sink("deliveries", stream_df, write_batch))
    return target.read()


def _invalid_rows(transactions: DataFrame) -> DataFrame:
    return transactions.where(~is_valid()).withColumn("verdict", staging_status())


def _append_new_transactions(
    target: StoredTable, batch_df: DataFrame, batch_id: int
) -> None:
    month = coalesce(100 * year(POSTED_DATE) + F.month(POSTED_DATE), lit(0))
    batch_months = batch_df.agg(collect_set(month)).first()[0]
    existing_df = target.read_parts(batch_months).select(batch_df.columns)
    # Unlike a join, partial aggregation collapses duplicates before the shuffle, avoiding skew.
    new_df = (
        batch_df.withColumn("is_stored", lit(False))
        .union(existing_df.withColumn("is_stored", lit(True)))
        .groupBy(batch_df.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
        .where("NOT is_stored")
        .drop("is_stored")
    )
    target.replace_parts(with_party_id(new_df), month, (), batch_metadata(batch_id))


def stream_replace_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER
) -> DataFrame:
    """Upsert incoming summaries into the target so that an older row never replaces a newer one.

    The state store holds the latest row per key, ordered by load date and then sequence number.
    """
    output_dir = output_folder(spark, output_dir)
    stream_df = read_table_stream(spark, data_dir, "merchant_loads", pace)
    order_cols = [LOAD_DATE, "load_seq"]
    value_cols = [
        name for name in stream_df.columns if name not in (PARTY_ID, *order_cols)
    ]
    latest_df = (
        stream_df.where(isnotnull(PARTY_ID))
        .groupBy(PARTY_ID)
        .agg(F.max(struct(*order_cols, *value_cols)).alias("newest"))
        .select(PARTY_ID, "newest.*")
        .drop("load_seq")
    )
    target = merchant_target(spark, data_dir, output_dir)
    run_streams(
        spark,
        output_dir,
        pace,
        Sink(
            "card_merchants",
            latest_df,
            partial(patch_once, target, [PARTY_ID]),
            "update",
        ),
        _appending_sink(output_dir, "keyless_loads", stream_df.where(isnull(PARTY_ID))),
    )
    return target.read()


def stream_line_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER
) -> DataFrame:
    """Parse incoming records into a typed table, quarantining invalid ones with their raw line.

    Returns every record's validation status, plus the parsed values of accepted records.
    """
    output_dir = output_folder(spark, output_dir)
    stream_df = read_table_stream(spark, data_dir, "merchant_lines", pace)
    parsed_df = parse_records(stream_df, SUMMARY_SCHEMA, PARTY_ID)
    target = output_table(spark, output_dir, "parsed_lines")
    quarantine = output_table(spark, output_dir, "unparsed_lines")
    target.create(accepted_records(parsed_df).schema)
    quarantine.create(rejected_records(parsed_df, SUMMARY_SCHEMA).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            append_once(target, accepted_records(batch_df), batch_id)
            append_once(
                quarantine, rejected_records(batch_df, SUMMARY_SCHEMA), batch_id
            )

    run_streams(spark, output_dir, pace, Sink("parsed_lines", parsed_df, write_batch))
    accepted_df = target.read().select(
        "line_id", lit(ACCEPTED).alias("verdict"), *SUMMARY_SCHEMA.names
    )
    rejected_df = quarantine.read().select("line_id", "verdict")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
