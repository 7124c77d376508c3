"""Dry runs on sandbox copies that leave the production tables unchanged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from ledgerfold.functions.keys import party_key
from ledgerfold.functions.periods import DEFAULT_DATES, DateRange, today
from ledgerfold.functions.predicates import in_sample
from ledgerfold.operators.frames import (
    create_small_dataframe,
    concat_columns,
    union_by_name,
)
from ledgerfold.operators.profile import date_bounds, null_counts
from ledgerfold.operators.reconcile import validate_totals
from ledgerfold.operators.rollup import (
    deduplicate_by_party,
    filter_valid_transactions,
    with_party_id,
)
from ledgerfold.plans.refresh.full import STORED_KEY_SUMMARY_SQL, refreshed_rows
from ledgerfold.schemas import PARTY_ID
from ledgerfold.sources.sandbox import Sandbox
from ledgerfold.sources.sql_template import SqlTemplate, select
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import output_folder


def _create_sandbox(
    output_dir: str | None, staging: DataFrame, target: DataFrame
) -> Sandbox:
    folder = output_folder(staging.sparkSession, output_dir)
    return Sandbox.create(f"{folder}/sandbox", staging, target)


def _read_production_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "card_trans"), read_table(
        spark, data_dir, "card_merchants"
    )


def sandbox_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy staging once and the target twice, and report row and null counts per copied column."""
    sandbox = _create_sandbox(output_dir, *_read_production_tables(spark, data_dir))
    return union_by_name(
        null_counts(table.read()).select(lit(name).alias("copy_name"), "*")
        for name, table in sandbox._asdict().items()
    )


def sandbox_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Run a refresh in a sandbox and return each party's outcome with its baseline values."""
    sandbox = _create_sandbox(output_dir, *_read_production_tables(spark, data_dir))
    source_rows = refreshed_rows(sandbox.staging.read(), run_date, DEFAULT_DATES)
    upserted_rows = sandbox.working.upsert(source_rows, [PARTY_ID])

    baseline = sandbox.baseline.read().select(
        PARTY_ID,
        lit(True).alias("in_baseline"),
        col("total_tnx_count").alias("baseline_tnx_count"),
        col("total_usd_amount").alias("baseline_usd_amount"),
        col("duns_number").alias("baseline_duns_number"),
    )
    outcome = when(isnull("in_baseline"), "inserted").when(
        col("was_loaded"), "replaced"
    )
    return (
        sandbox.working.read()
        .join(
            upserted_rows.select(PARTY_ID, lit(True).alias("was_loaded")),
            PARTY_ID,
            "left",
        )
        .join(baseline, PARTY_ID, "left")
        .select(
            PARTY_ID,
            outcome.otherwise("untouched").alias("outcome"),
            "total_tnx_count",
            "total_usd_amount",
            "duns_number",
            "baseline_tnx_count",
            "baseline_usd_amount",
            "baseline_duns_number",
        )
    )


def checklist_cutover_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Run a full cutover in a sandbox: copy, store keys, compute date bounds, load and validate.

    The load covers the earliest posted date up to but excluding the latest, matching a date-sliced
    read with those bounds. ``skipped_rows`` is the number of valid rows this excludes.
    """
    transactions, merchants = _read_production_tables(spark, data_dir)
    sandbox = _create_sandbox(output_dir, with_party_id(transactions), merchants)
    staging = sandbox.staging.read()

    profile = date_bounds(filter_valid_transactions(staging)).selectExpr(
        "min_dt", "max_dt", "undated_rows + rows_on_max_dt AS skipped_rows"
    )
    bounds = profile.first()
    if bounds.min_dt is not None:
        template = SqlTemplate.from_file(STORED_KEY_SUMMARY_SQL)
        sql = template.render(
            DateRange(bounds.min_dt, bounds.max_dt), run_date or today()
        )
        summaries = select(spark, sql, {"card_trans_keyed": staging})
        sandbox.working.upsert(deduplicate_by_party(summaries), [PARTY_ID])

    totals = validate_totals(staging, sandbox.working.read()).select(
        "tgt_rows",
        "tgt_total_usd",
        "tgt_total_tnx",
        "expected_rows",
        "expected_total_usd",
        "expected_total_tnx",
    )
    return concat_columns(
        create_small_dataframe(spark, [bounds.asDict()], profile.schema), totals
    )


def sandbox_party_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Build a small sandbox with all rows of the sampled parties, so a dry run gives exact totals.

    Sampling depends only on the key, so both tables are filtered at scan time without a join.
    """
    transactions, merchants = _read_production_tables(spark, data_dir)
    sandbox = _create_sandbox(
        output_dir,
        transactions.where(in_sample(party_key(), fraction, seed)),
        merchants.where(in_sample(PARTY_ID, fraction, seed)),
    )
    staging_keys = with_party_id(sandbox.staging.read()).selectExpr(
        PARTY_ID, "false AS in_target"
    )
    target_keys = sandbox.baseline.read().selectExpr(PARTY_ID, "true AS in_target")
    return (
        staging_keys.unionByName(target_keys)
        .groupBy(PARTY_ID)
        .agg(
            count_if(~col("in_target")).alias("staging_rows"),
            bool_or("in_target").alias("in_target"),
        )
    )
