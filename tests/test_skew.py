"""Skew handling: no single task has to process a hot key that holds a third of the staging rows."""

import hashlib

import pytest

from ledgerfold import jobs
from ledgerfold.operators import graph_tasks, skew
from ledgerfold.plans.expected_sql_parts import IS_VALID
from ledgerfold.schemas import (
    ACCOUNT,
    ATTRIBUTES,
    POSTED_DATE,
    TABLE_SCHEMAS,
    TRANSACTIONS_SCHEMA,
)
from tests.event_log import shuffled_rows_per_task
from tests.support import FIXED_SHUFFLE_SETTINGS, query, session_settings, write_rows

ROWS = 18_000
FILES = 12

# Use one task per file, and lower the advisory size so these small partitions count as large.
SCALED_DOWN_SETTINGS = {
    **FIXED_SHUFFLE_SETTINGS,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": str(FILES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture(scope="module")
def skewed_dir(sample_dir, tmp_path_factory):
    """Skewed staging rows: a third duplicate one row; another third share a merchant and date."""
    data_dir = tmp_path_factory.mktemp("skewed")
    valid_2026_sql = f"FROM card_trans WHERE {IS_VALID} AND year({POSTED_DATE}) = 2026"
    hot_row, *other_rows = query(
        sample_dir, f"{valid_2026_sql} ORDER BY hash(trans_id)"
    ).to_pylist()
    hot_key = {column: hot_row[column] for column in (*ATTRIBUTES, POSTED_DATE)}
    rows = []
    for i, row in enumerate(other_rows[: ROWS // 3]):
        rows += [row, hot_row, {**row, **hot_key, ACCOUNT: f"made up {i}"}]
    for offset in range(0, ROWS, ROWS // FILES):
        file_path = data_dir / "card_trans.parquet" / f"{offset}.parquet"
        write_rows(
            file_path, rows[offset : offset + ROWS // FILES], TRANSACTIONS_SCHEMA
        )
    for name in ("card_merchants", "job_specs"):
        table_rows = query(sample_dir, f"FROM {name}").to_pylist()
        write_rows(data_dir / f"{name}.parquet", table_rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def max_shuffled_rows_per_task(spark, build_df):
    def run_job():
        build_df().write.format("noop").mode("append").save()

    with session_settings(spark, SCALED_DOWN_SETTINGS):
        return max(shuffled_rows_per_task(spark, run_job))


def test_naive_repartition_by_merchant_is_skewed(spark, skewed_dir):
    staging_df = spark.read.parquet(f"{skewed_dir}/card_trans.parquet")

    assert (
        max_shuffled_rows_per_task(spark, lambda: staging_df.repartition(*ATTRIBUTES))
        >= ROWS * 2 / 3
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Synthetic parties with hot keys.

    A third share a phone number and postal code, and one party has a third of all transactions.
    """
    data_dir = tmp_path_factory.mktemp("crowded")
    tables = {
        "card_merchants": [
            {
                "party_id": f"party {n}",
                "merchant_nbr": f"number {n}",
                "phone_number": f"telephone {n % 3 and n}",
                "duns_number": None if n else "company",
                "merchant_country_cde": "US",
                "merchant_postal_cde": f"code {n % 3 and n}",
                "merchant_nm": hashlib.sha256(str(n).encode()).hexdigest()[:12],
            }
            for n in range(ROWS)
        ],
        "card_trans_keyed": [
            {"trans_id": n, "party_id": f"party {n % 3 and n}"} for n in range(ROWS)
        ],
        "merchant_loads": [
            {"load_seq": n, "party_id": f"party {n}"} for n in range(ROWS)
        ],
    }
    for name, rows in tables.items():
        for offset in range(0, ROWS, ROWS // FILES):
            file_path = data_dir / f"{name}.parquet" / f"{offset}.parquet"
            write_rows(
                file_path, rows[offset : offset + ROWS // FILES], TABLE_SCHEMAS[name]
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.merchant_entity_clusters,
        jobs.party_layout_lookup,
        jobs.registry_number_propagation,
        jobs.similar_party_pairs,
    ],
)
def test_hot_keys_are_distributed_across_tasks(spark, crowded_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 500)
    monkeypatch.setattr(graph_tasks, "EDGES_AT_ONCE", 1000)
    monkeypatch.setitem(SCALED_DOWN_SETTINGS, "spark.sql.shuffle.partitions", "64")
    monkeypatch.setitem(
        SCALED_DOWN_SETTINGS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
    )

    assert (
        0
        < max_shuffled_rows_per_task(spark, lambda: job(spark, crowded_dir))
        < ROWS / 4
    )
