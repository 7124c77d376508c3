"""Incremental refreshes of the existing target table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    isnull,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from ledgerfold.functions.keys import party_key
from ledgerfold.functions.periods import FULL_REFRESH_DATES, date_literal
from ledgerfold.operators.changes import changed_groups, checksums_by
from ledgerfold.operators.conform import conform_to_schema
from ledgerfold.operators.merge import (
    anti_join,
    changed_rows,
    is_unprocessed,
    update_matched,
)
from ledgerfold.operators.reconcile import compare_by_key
from ledgerfold.operators.rollup import (
    as_partials,
    merge_partials_with_variants,
    deduplicate_by_party,
    aggregate_metrics,
    filter_valid_transactions,
    with_party_id,
)
from ledgerfold.plans.defaults import merchant_target, with_load_date
from ledgerfold.plans.refresh.full import refreshed_rows
from ledgerfold.schemas import ATTRIBUTES, LOAD_DATE, METRICS, PARTY_ID, SUMMARY_SCHEMA
from ledgerfold.sources.audit import AuditLog
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, output_folder

# Maximum number of 8-byte key hashes to broadcast when filtering staging before the shuffle.
MAX_BROADCAST_HASHES = 4_000_000

_DELIVERIES_NOTE = "deliveries seen"


def incrementally_refreshed(
    merchants: DataFrame,
    partials: DataFrame,
    run_date: date | None,
    account_count_col: str | None = None,
) -> DataFrame:
    """Return ``merchants`` incrementally refreshed from partial aggregates, which are read once.

    New parties are inserted only from partials flagged ``is_fresh``, meaning their load date is not
    yet in the target. Four metrics are then recomputed over each party's full history, and a null
    first occurrence date is backfilled. ``account_count_col`` names the column of precomputed
    account counts, if any.
    """
    fresh_attributes = when(col("is_fresh"), struct(*ATTRIBUTES))
    parties = merge_partials_with_variants(
        with_party_id(partials), PARTY_ID, fresh_attributes, account_count_col
    )
    parties = materialize(parties)
    fresh_parties = parties.where("variant_count > 0").select(
        PARTY_ID, "greatest_variant.*"
    )
    inserts = with_load_date(anti_join(fresh_parties, merchants, [PARTY_ID]), run_date)
    return update_matched(
        merchants.unionByName(conform_to_schema(inserts, merchants.schema)),
        parties,
        [PARTY_ID],
        overwrite=[
            "counter_party_cnt",
            "total_usd_amount",
            "total_tnx_count",
            "last_tnx_date",
        ],
        fill=["first_occur_date"],
    )


def legacy_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Insert new parties, update metrics and backfill first dates in one write, and log the run."""
    output_dir = output_folder(spark, output_dir)
    target = merchant_target(spark, data_dir, output_dir)
    audit = AuditLog(spark, f"{output_dir}/job_audit")
    with audit.attempt("legacy_incremental_refresh", target.row_count):
        current_version = target.version().number
        merchants = target.read(current_version)
        rows = as_partials(
            filter_valid_transactions(read_table(spark, data_dir, "card_trans"))
        )
        partials = rows.withColumn("is_fresh", is_unprocessed(merchants, LOAD_DATE))
        target.overwrite(
            incrementally_refreshed(merchants, partials, run_date),
            after=current_version,
        )
    return target.read()


def summarise_affected_parties(
    transactions: DataFrame,
    watermark: date | None,
    changed_days: Sequence[int] = (),
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Summarise the full history of parties with rows loaded after ``watermark`` or on a changed day.

    Without a watermark, all parties are included. Up to ``max_broadcast`` key hashes are broadcast
    to filter out other parties' rows at the scan. Above that limit, all rows are aggregated, which
    shuffles less than joining the raw rows. Both paths apply an exact filter after aggregation.
    """
    rows = filter_valid_transactions(transactions, FULL_REFRESH_DATES)
    if watermark is None:
        return deduplicate_by_party(with_party_id(aggregate_metrics(rows, ATTRIBUTES)))

    is_new = (col(LOAD_DATE) > date_literal(watermark)) | unix_date(LOAD_DATE).isin(
        *changed_days
    )
    key_hash = xxhash64(party_key())
    affected_hashes = materialize(
        rows.where(is_new).select(key_hash.alias("touched_hash")).distinct()
    )
    if affected_hashes.count() <= max_broadcast:
        rows = rows.join(
            broadcast(affected_hashes), key_hash == col("touched_hash"), "left_semi"
        )

    summaries = with_party_id(
        aggregate_metrics(rows, ATTRIBUTES, bool_or(is_new).alias("has_new_row"))
    )
    is_affected = bool_or("has_new_row").over(Window.partitionBy(PARTY_ID))
    affected_summaries = summaries.withColumn("is_touched", is_affected).where(
        "is_touched"
    )
    return deduplicate_by_party(affected_summaries).drop("has_new_row", "is_touched")


def touched_party_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Refresh only the parties with staging rows loaded after the target's latest load date.

    Each run records the batch size per load date, so the next run also detects late-arriving rows
    with an earlier date. Returns the written parties, with ``is_new`` flagging inserts.
    """
    target = merchant_target(spark, data_dir, output_dir)
    existing_rows = target.read()
    watermark = existing_rows.agg(F.max(LOAD_DATE)).first()[0]
    transactions = read_table(spark, data_dir, "card_trans")
    load_checksums = checksums_by(transactions.select(LOAD_DATE), unix_date(LOAD_DATE))
    changed_days = changed_groups(
        target.note(_DELIVERIES_NOTE, load_checksums), load_checksums
    )
    summaries = with_load_date(
        summarise_affected_parties(transactions, watermark, changed_days), run_date
    )
    written_rows = target.patch(
        summaries, [PARTY_ID], {_DELIVERIES_NOTE: load_checksums}
    )

    existing_keys = existing_rows.select(PARTY_ID, lit(True).alias("is_known"))
    is_new = isnull("is_known").alias("is_new")
    return written_rows.join(existing_keys, PARTY_ID, "left").select(
        PARTY_ID, is_new, *METRICS
    )


def changed_party_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Compute a full refresh and write only the rows with new or changed attributes or metrics.

    Unchanged parties are not rewritten, so they keep their enrichment and load date.
    Returns the written parties, with ``is_new`` for inserts and ``changed_columns`` for updates.
    """
    target = merchant_target(spark, data_dir, output_dir)
    existing_rows = target.read()
    source_rows = refreshed_rows(read_table(spark, data_dir, "card_trans"), run_date)
    changes = changed_rows(
        source_rows, existing_rows, [PARTY_ID], [*ATTRIBUTES, *METRICS]
    )
    written_rows = target.patch(changes, [PARTY_ID]).select(SUMMARY_SCHEMA.names)

    comparison = compare_by_key(
        written_rows, existing_rows, [PARTY_ID], ignore=[LOAD_DATE]
    ).where("in_left")
    return comparison.selectExpr(
        PARTY_ID, "NOT in_right AS is_new", "differing_columns AS changed_columns"
    )
