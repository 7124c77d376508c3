"""Load summary rows in batches, one per load date.

Each batch creates a target version, but all batches are written in one pass and the target is not
rewritten per batch. Each version stores its batch checksums, so later runs can detect corrections
and late-arriving rows.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    unix_date,
)

from ledgerfold.functions.periods import to_epoch_day
from ledgerfold.operators.changes import changed_groups, checksums_by
from ledgerfold.operators.frames import create_small_dataframe
from ledgerfold.operators.history import build_change_history
from ledgerfold.operators.merge import greatest_per_key
from ledgerfold.plans.defaults import merchant_target, output_table
from ledgerfold.schemas import (
    BIGINT,
    LOAD_DATE,
    MERCHANTS_SCHEMA,
    METRICS,
    PARTY_ID,
    schema_of,
)
from ledgerfold.sources.stored import StoredTable, Version
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, output_folder, run_concurrently

# Version metadata keyed by epoch day: each batch's checksum and the target row count after it.
_CHECKSUMS_KEY = "batch checksums"
_ROW_COUNT_KEY = "rows after batch"

# Version metadata for the last batch: its ``folder`` and parent version number (``built on``).
_LAST_BATCH_KEY = "last batch loaded"


def load_batches(target: StoredTable, loads: DataFrame) -> None:
    """Commit one target version per batch, in date order.

    Batches before the earliest new, changed or deleted batch are skipped. The rest are rolled back
    and reloaded. Writes from other jobs are never rolled back.
    """
    checksums = checksums_by(loads, _batch_day())
    current = target.version()
    base = _find_base_version(target, current, checksums)
    changed_days = changed_groups(base.notes.get(_CHECKSUMS_KEY, {}), checksums)
    folders = {}
    if changed_days:
        pending = loads.where(
            col(LOAD_DATE) >= date_from_unix_date(lit(changed_days[0]))
        )
        valid_rows = pending.where(isnotnull(PARTY_ID))
        deduplicated = greatest_per_key(valid_rows, [LOAD_DATE, PARTY_ID], ["load_seq"])
        folders = target.write_parts(deduplicated.drop("load_seq"), _batch_day())
    row_counts = {
        **base.notes.get(_ROW_COUNT_KEY, {}),
        **_count_rows_after_each_batch(target, base, folders),
    }

    if base != current:
        target.restore(base.number)
        base = target.version()
    for day, folder in folders.items():
        loaded_days = [day_key for day_key in checksums if int(day_key) <= day]
        metadata = {
            _CHECKSUMS_KEY: {day_key: checksums[day_key] for day_key in loaded_days},
            _ROW_COUNT_KEY: {
                day_key: row_counts.get(day_key) for day_key in loaded_days
            },
            _LAST_BATCH_KEY: {"folder": folder, "built on": base.number},
        }
        base = target.add_patch(base, folder, [PARTY_ID], metadata)


def _batch_day() -> Column:
    return unix_date(LOAD_DATE)


def _find_base_version(
    target: StoredTable, version: Version, checksums: Mapping[str, str]
) -> Version:
    """Search back from ``version`` for one with no stale batches or written by another job."""
    while (last_batch := version.notes.get(_LAST_BATCH_KEY)) and last_batch[
        "folder"
    ] in version.patches[-1:]:
        changed_days = changed_groups(version.notes[_CHECKSUMS_KEY], checksums)
        if not changed_days or changed_days[0] > get_batch_days(version)[-1]:
            break
        version = target.version(last_batch["built on"])
    return version


def _count_rows_after_each_batch(
    target: StoredTable, base: Version, folders: Mapping[int, str]
) -> dict:
    """Return the cumulative distinct key count after each batch, without scanning each version."""
    if not folders:
        return {}
    base_keys = target.read(base.number).select(
        PARTY_ID, lit(min(folders)).alias("day")
    )
    batch_keys = target.scan(base.schema, *folders.values()).select(
        PARTY_ID, _batch_day()
    )
    first_seen = (
        base_keys.union(batch_keys).groupBy(PARTY_ID).agg(F.min("day").alias("day"))
    )
    inserts_by_day = dict(first_seen.groupBy("day").count().collect())
    running_totals = accumulate(inserts_by_day.get(day, 0) for day in folders)
    return dict(zip(map(str, folders), running_totals, strict=True))


def get_batch_days(version: Version) -> list[int]:
    """Return the epoch days of the batches in ``version``, in order."""
    return list(map(int, version.notes.get(_CHECKSUMS_KEY, ())))


def version_as_of(target: StoredTable, day: date | None) -> int:
    """Return the latest version with no batches after ``day``, or no batches if it is ``None``."""
    return next(
        version.number
        for version in target.history()
        if all(
            day and batch_day <= to_epoch_day(day)
            for batch_day in get_batch_days(version)
        )
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_good_day: date = date(2026, 11, 30),
) -> DataFrame:
    """Load all batches, then roll back to the stored version as of ``last_good_day``.

    Batches rolled back by a previous run are not reloaded.
    """
    target = merchant_target(spark, data_dir, output_dir)
    loaded_days = {
        day for version in target.history() for day in get_batch_days(version)
    }
    rolled_back_days = [day for day in loaded_days if day > to_epoch_day(last_good_day)]
    loads = read_table(spark, data_dir, "merchant_loads")
    load_batches(target, loads.where(~_batch_day().isin(rolled_back_days)))
    last_good_version = version_as_of(target, last_good_day)
    if last_good_version != target.version().number:
        target.restore(last_good_version)
    return target.read()


def validate_batches(loads: DataFrame) -> DataFrame:
    """Count data quality violations per batch and mark those with none as ``published``."""
    violation_counts = loads.groupBy(LOAD_DATE).agg(
        F.count("*").alias("row_count"),
        count_if(isnull(PARTY_ID)).alias("null_keys"),
        count_if(expr("counter_party_cnt > total_tnx_count")).alias("bad_counts"),
        count_if(expr("first_occur_date > last_tnx_date")).alias("bad_dates"),
    )
    return violation_counts.withColumn(
        "published", expr("null_keys + bad_counts + bad_dates = 0")
    )


def gated_batch_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish batches that pass validation and quarantine every row of those that fail.

    The quarantine table is overwritten on each run, so corrected batches are removed from it.
    Returns each batch's violation counts and the target row count after that batch.
    """
    output_dir = output_folder(spark, output_dir)
    target = merchant_target(spark, data_dir, output_dir)
    quarantine = output_table(spark, output_dir, "refused_batches")
    loads = read_table(spark, data_dir, "merchant_loads")

    batches = materialize(validate_batches(loads))
    valid_batches = batches.where("published")
    run_concurrently(
        spark,
        lambda: load_batches(target, loads.join(valid_batches, LOAD_DATE, "left_semi")),
        lambda: quarantine.overwrite(loads.join(valid_batches, LOAD_DATE, "left_anti")),
    )

    count_records = [
        {"day": int(day), "rows": count}
        for day, count in target.note(_ROW_COUNT_KEY, {}).items()
    ]
    row_counts = create_small_dataframe(
        spark, count_records, schema_of(day=BIGINT, rows=BIGINT)
    )
    # Forward-fill counts over rejected batches. The unpartitioned window has one row per load date.
    latest_count = last("rows", ignorenulls=True).over(Window.orderBy(LOAD_DATE))
    initial_count = target.read(version_as_of(target, day=None)).count()
    return batches.join(row_counts, _batch_day() == col("day"), "left").select(
        *batches.columns,
        coalesce(latest_count, lit(initial_count)).alias("target_rows"),
    )


def load_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per change in a party's loaded metrics."""
    metrics = [col(name).cast(MERCHANTS_SCHEMA[name].dataType) for name in METRICS]
    loads = read_table(spark, data_dir, "merchant_loads").where(isnotnull(PARTY_ID))
    loads = loads.select(PARTY_ID, LOAD_DATE, "load_seq", *metrics)
    history = output_table(spark, output_dir, "merchant_history")
    history.overwrite(
        build_change_history(loads, PARTY_ID, LOAD_DATE, "load_seq", METRICS)
    )
    return history.read()
