"""Streaming jobs that maintain running totals over the staging transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerfold.functions.periods import FULL_REFRESH_DATES, WINDOW_START, WindowPlan
from ledgerfold.operators.merge import anti_join, upsert
from ledgerfold.operators.rollup import (
    additive_metrics,
    control_totals,
    valid_transactions_with_party_id,
    deduplicate_by_party,
    filter_valid_transactions,
    with_party_id,
)
from ledgerfold.plans.defaults import REPORTING_WEEKS, output_table
from ledgerfold.schemas import (
    ACCOUNT,
    ATTRIBUTES,
    BIGINT,
    CATEGORY,
    LOAD_DATE,
    METRICS,
    PARTY_ID,
    POSTED_DATE,
    TEXT,
    USD_AMOUNT,
    merchant_column_types,
    schema_of,
)
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table
from ledgerfold.streaming.arrivals import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    Sink,
    append_once,
    batch_metadata,
    has_batch,
    is_new_batch,
    patch_once,
    read_table_stream,
    run_streams,
    aggregate_stream,
)
from ledgerfold.workspace import materialize, output_folder

RUNNING_SUMMARY_SCHEMA = schema_of(
    **merchant_column_types(PARTY_ID, *ATTRIBUTES, *METRICS)
)
NEW_PARTY_FEED_SCHEMA = schema_of(party_id=TEXT, batch_id=BIGINT)

# Number of hash buckets for tables keyed by party. A batch reads only its own parties' buckets.
BUCKETS = 32

_BUCKET_COUNT_KEY = "buckets"


def _bucket_of_party(table: StoredTable, buckets: int) -> Column:
    """Return the bucket ID expression for ``table``. The bucket count is fixed on first use."""
    if table.note(_BUCKET_COUNT_KEY) is None:
        table.record({_BUCKET_COUNT_KEY: buckets})
    return pmod(xxhash64(PARTY_ID), lit(table.note(_BUCKET_COUNT_KEY)))


def aggregate_merchant_stream(transactions: DataFrame) -> DataFrame:
    """Aggregate additive metrics per attribute tuple, plus one row per (tuple, account) pair.

    Streams do not support exact distinct counts, so new pairs are flagged instead. State is one
    small entry per pair, distributed across the cluster, rather than a growing set per merchant.
    """
    metrics_row = struct(lit(None).alias(ACCOUNT), USD_AMOUNT, POSTED_DATE)
    account_row = struct(
        ACCOUNT, lit(None).alias(USD_AMOUNT), lit(None).alias(POSTED_DATE)
    )
    row_pair = when(isnotnull(ACCOUNT), array(metrics_row, account_row))
    exploded_df = transactions.select(
        *ATTRIBUTES, inline(row_pair.otherwise(array(metrics_row)))
    )
    return aggregate_stream(exploded_df, [*ATTRIBUTES, ACCOUNT], *additive_metrics())


def get_changed_parties(changes_df: DataFrame) -> DataFrame:
    """Reduce a batch from ``aggregate_merchant_stream`` to one row per party.

    Keeps each party's greatest attribute tuple, with its metrics and ``new_accounts`` count.
    """
    additive_cols = [name for name in METRICS if name != "counter_party_cnt"]
    aggregated_df = changes_df.groupBy(*ATTRIBUTES).agg(
        count_if(col("is_new") & isnotnull(ACCOUNT)).alias("new_accounts"),
        *(
            F.max(when(isnull(ACCOUNT), col(name))).alias(name)
            for name in additive_cols
        ),
    )
    return deduplicate_by_party(with_party_id(aggregated_df))


def compute_changed_summaries(
    parties_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute the summaries to upsert into ``existing_df`` from ``get_changed_parties`` output.

    When attribute tuples share a key, the greatest is kept even if only a lesser one changed. A
    tuple that replaces the stored one must therefore be new, as must all of its accounts.
    """
    attributes = struct(*ATTRIBUTES)
    existing_attributes = col("holder")
    lookup_df = existing_df.select(
        PARTY_ID, attributes.alias("holder"), "counter_party_cnt"
    )
    existing_count = when(
        attributes == existing_attributes, col("counter_party_cnt")
    ).otherwise(0)
    return (
        parties_df.join(lookup_df, PARTY_ID, "left")
        .where(existing_attributes.isNull() | (attributes >= existing_attributes))
        .withColumn("counter_party_cnt", existing_count + col("new_accounts"))
        .select(existing_df.columns)
    )


def stream_merchant_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain exact merchant summaries, upserting the changed parties after each batch.

    Each batch reads and rewrites only the target ``buckets`` that contain its parties.
    """
    output_dir = output_folder(spark, output_dir)
    stream_df = filter_valid_transactions(
        read_table_stream(spark, data_dir, "card_trans", pace), FULL_REFRESH_DATES
    )
    target = output_table(spark, output_dir, "merchant_summaries").create(
        RUNNING_SUMMARY_SCHEMA
    )
    bucket = _bucket_of_party(target, buckets)

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(target, changes_df, batch_id):
            parties_df = materialize(get_changed_parties(changes_df))
            affected_buckets = parties_df.agg(collect_set(bucket)).first()[0]
            existing_df = target.read_parts(affected_buckets)
            merged_df = upsert(
                existing_df,
                compute_changed_summaries(parties_df, existing_df),
                [PARTY_ID],
            )
            target.replace_parts(
                merged_df, bucket, affected_buckets, batch_metadata(batch_id)
            )

    sink = Sink(
        "merchant_summaries",
        aggregate_merchant_stream(stream_df),
        write_batch,
        "update",
    )
    run_streams(spark, output_dir, pace, sink)
    return target.read()


def stream_window_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    windows: WindowPlan = REPORTING_WEEKS,
    days_on_time: int = 3,
) -> DataFrame:
    """Maintain control totals and late-arriving row counts per window and category.

    Windows are aligned with ``windows`` but extend beyond its range to cover every posted date.
    """
    output_dir = output_folder(spark, output_dir)
    stream_df = filter_valid_transactions(
        read_table_stream(spark, data_dir, "card_trans", pace)
    )
    late_row_count = count_if(datediff(LOAD_DATE, POSTED_DATE) > days_on_time).alias(
        "late_rows"
    )
    window_end = date_add(WINDOW_START, windows.days).alias("win_end")
    totals_df = (
        stream_df.where(isnotnull(POSTED_DATE))
        .groupBy(windows.start_of(POSTED_DATE).alias(WINDOW_START), CATEGORY)
        .agg(*control_totals(), late_row_count)
        .select(
            WINDOW_START,
            CATEGORY,
            window_end,
            "row_count",
            "total_usd_amount",
            "late_rows",
        )
    )
    table = output_table(spark, output_dir, "window_totals").create(totals_df.schema)
    write_batch = partial(patch_once, table, [WINDOW_START, CATEGORY])
    run_streams(
        spark, output_dir, pace, Sink("window_totals", totals_df, write_batch, "update")
    )
    return table.read()


def stream_new_parties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain and return totals for parties missing from the target, emitting each to a feed once.

    The stream is stateless. The target's keys are snapshotted once, with the same ``buckets`` as
    the totals, and each batch reads only the buckets that contain its parties.
    """
    output_dir = output_folder(spark, output_dir)
    stream_df = valid_transactions_with_party_id(
        read_table_stream(spark, data_dir, "card_trans", pace)
    )
    table = output_table(spark, output_dir, "new_parties").create(
        _party_totals(stream_df).schema
    )
    feed = output_table(spark, output_dir, "new_party_feed").create(
        NEW_PARTY_FEED_SCHEMA
    )
    bucket = _bucket_of_party(table, buckets)
    known_parties = output_table(spark, output_dir, "known_parties")
    if not known_parties.exists():
        keys_df = read_table(spark, data_dir, "card_merchants").select(PARTY_ID)
        known_parties.replace_parts(keys_df, bucket, ())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        # Aggregate to one row per party before joining, so hot keys do not skew the joins.
        totals_df = materialize(_party_totals(batch_df))
        affected_buckets = totals_df.agg(collect_set(bucket)).first()[0]
        unmatched_df = anti_join(
            totals_df, known_parties.read_parts(affected_buckets), [PARTY_ID]
        )
        existing_df = table.read_parts(affected_buckets)
        # Commit the feed before the totals, so a replay can still tell which parties are new.
        new_parties_df = anti_join(unmatched_df, existing_df, [PARTY_ID])
        append_once(
            feed,
            new_parties_df.select(PARTY_ID, lit(batch_id).alias("batch_id")),
            batch_id,
        )
        merged_df = _merge_totals(existing_df.unionByName(unmatched_df))
        table.replace_parts(
            merged_df, bucket, affected_buckets, batch_metadata(batch_id)
        )

    run_streams(spark, output_dir, pace, Sink("new_parties", stream_df, write_batch))
    return table.read()


def _party_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(PARTY_ID).agg(
        F.min(LOAD_DATE).alias("first_load_date"), *control_totals()
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("row_count", "total_usd_amount"))
    return totals_df.groupBy(PARTY_ID).agg(
        F.min("first_load_date").alias("first_load_date"), *sums
    )
