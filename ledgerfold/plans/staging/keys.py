"""Backfill, repair and migrate party keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, isnotnull, isnull, when

from ledgerfold.functions.keys import legacy_key, party_key
from ledgerfold.operators.merge import first_per_key
from ledgerfold.operators.rollup import with_party_id
from ledgerfold.plans.defaults import merchant_target, output_table
from ledgerfold.schemas import LOAD_DATE, PARTY_ID
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import output_folder, run_concurrently

_MIGRATED_FROM_VERSION_KEY = "keys migrated from version"


def party_key_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every staging row with its ``party_id``, so later refreshes need not compute it."""
    keyed_table = output_table(spark, output_dir, "card_trans_keyed")
    keyed_table.overwrite(with_party_id(read_table(spark, data_dir, "card_trans")))
    return keyed_table.read()


def find_invalid_keys(keyed_df: DataFrame) -> DataFrame:
    """Return rows whose stored key is ``missing``, or ``stale`` after an attribute change."""
    return keyed_df.select(
        "trans_id",
        LOAD_DATE,
        col(PARTY_ID).alias("old_party_id"),
        party_key().alias("new_party_id"),
        when(isnull(PARTY_ID), "missing").otherwise("stale").alias("defect"),
    ).where("old_party_id IS DISTINCT FROM new_party_id")


def stored_key_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keyed staging feed with every key recomputed; return the rows whose key changed."""
    keyed_df = read_table(spark, data_dir, "card_trans_keyed")
    output_table(spark, output_dir, "card_trans_repaired").overwrite(
        with_party_id(keyed_df)
    )
    return find_invalid_keys(keyed_df)


def legacy_key_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the target to the current key format; write and return the old-to-new key mapping.

    Rows that collide on the new key are deduplicated by latest load date, then smallest old key.
    The migration is idempotent: a rerun only rebuilds the mapping.
    """
    output_dir = output_folder(spark, output_dir)
    target = merchant_target(spark, data_dir, output_dir)
    current_version = target.version()
    merchants = target.read(
        current_version.notes.get(_MIGRATED_FROM_VERSION_KEY, current_version.number)
    )
    rekeyed_df = merchants.withColumns(
        {PARTY_ID: party_key(), "old_party_id": col(PARTY_ID)}
    )
    deduplicated_df = first_per_key(
        rekeyed_df, [PARTY_ID], [desc(LOAD_DATE), asc("old_party_id")]
    )

    old_key = col("old_party_id")
    key_style = when(old_key == col(PARTY_ID), "current").when(
        old_key == legacy_key(), "legacy"
    )
    # Join on the old key, which is unique, to avoid skew when many rows share a new key.
    retained_keys = deduplicated_df.selectExpr("old_party_id", "true AS survives")
    mapping_df = rekeyed_df.join(retained_keys, "old_party_id", "left").select(
        "old_party_id",
        col(PARTY_ID).alias("new_party_id"),
        key_style.otherwise("other").alias("key_style"),
        isnotnull("survives").alias("survives"),
    )

    def migrate_target() -> None:
        if _MIGRATED_FROM_VERSION_KEY not in current_version.notes:
            commit_metadata = {_MIGRATED_FROM_VERSION_KEY: current_version.number}
            target.overwrite(
                deduplicated_df.drop("old_party_id"),
                commit_metadata,
                after=current_version.number,
            )

    mapping_table = output_table(spark, output_dir, "party_key_mapping")
    run_concurrently(spark, migrate_target, lambda: mapping_table.overwrite(mapping_df))
    return mapping_table.read()
