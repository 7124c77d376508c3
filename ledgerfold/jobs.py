"""Registry of built-in jobs, called by name: ``jobs.merchant_full_refresh(spark, data_dir)``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerfold.plans.catalogue import previews, runner
from ledgerfold.plans.entities import enrichment, links
from ledgerfold.plans.loads import batches, exports, summaries, templated
from ledgerfold.plans.models import categories, matches, volumes
from ledgerfold.plans.refresh import full, incremental, rehearsal, windowed
from ledgerfold.plans.reports import estimates, impact, totals, validation
from ledgerfold.plans.staging import cleaning, keys, layouts, slicing
from ledgerfold.streaming import ingest, running_totals

_JOBS = (
    previews.failed_job_backlog,
    previews.job_slice_coverage,
    previews.job_window_plan,
    runner.multi_job_run,
    enrichment.merchant_enrichment_fill,
    links.merchant_entity_clusters,
    links.registry_number_propagation,
    links.similar_party_pairs,
    batches.gated_batch_load,
    batches.load_rollback,
    batches.load_version_history,
    exports.custom_dialect_export,
    exports.exported_files_load,
    exports.merchant_rollup_export,
    exports.text_export_round_trip,
    exports.windowed_export,
    summaries.append_load,
    summaries.delimited_replace_load,
    summaries.replace_upsert_load,
    templated.dependent_sql_run,
    templated.templated_query_load,
    templated.windowed_query_load,
    categories.sic_code_prediction,
    matches.registry_match_model,
    volumes.posting_volume_forecast,
    full.merchant_full_refresh,
    full.merchant_rollup,
    full.refresh_keep_enrichment,
    full.refresh_retire_vanished,
    full.stored_key_refresh,
    incremental.changed_party_refresh,
    incremental.legacy_incremental_refresh,
    incremental.touched_party_refresh,
    rehearsal.checklist_cutover_run,
    rehearsal.sandbox_party_sample,
    rehearsal.sandbox_refresh,
    rehearsal.sandbox_snapshot,
    windowed.late_window_restatement,
    windowed.windowed_append_load,
    windowed.windowed_refresh_last_wins,
    windowed.windowed_refresh_resume,
    windowed.windowed_refresh_staged_merge,
    estimates.approx_counterparty_rollup,
    estimates.approx_hot_parties,
    estimates.approx_slice_bounds,
    estimates.approx_staging_expectations,
    estimates.approx_window_merge,
    impact.batching_loss_report,
    impact.enrichment_loss_report,
    impact.legacy_parity_report,
    impact.party_key_collisions,
    impact.unprocessed_load_backlog,
    totals.category_subtotals,
    totals.collision_free_rollup,
    totals.hot_party_report,
    totals.normalized_party_rollup,
    totals.party_month_history,
    validation.load_lag_profile,
    validation.party_reconcile,
    validation.post_run_validation,
    validation.staging_column_profile,
    validation.target_integrity_report,
    cleaning.redelivery_dedup,
    cleaning.staging_reject_split,
    keys.legacy_key_migration,
    keys.party_key_backfill,
    keys.stored_key_repair,
    layouts.date_layout_write,
    layouts.party_layout_lookup,
    slicing.adaptive_slice_split,
    slicing.balanced_date_slices,
    slicing.cut_point_sliced_scan,
    slicing.date_sliced_scan,
    slicing.month_histogram,
    slicing.numeric_sliced_scan,
    slicing.posted_date_bounds,
    ingest.stream_dedup_ingest,
    ingest.stream_line_ingest,
    ingest.stream_replace_upsert,
    running_totals.stream_merchant_refresh,
    running_totals.stream_new_parties,
    running_totals.stream_window_totals,
)
_BY_NAME = {job.__name__: job for job in _JOBS}

__all__ = sorted(_BY_NAME)


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in _BY_NAME:
        raise AttributeError(f"There is no job named {name}")
    return _BY_NAME[name]


def __dir__() -> list[str]:
    return __all__
