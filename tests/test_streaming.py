"""Streaming jobs produce the same tables regardless of batching, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ledgerfold import jobs
from ledgerfold.plans.expected_sql_parts import IS_VALID
from ledgerfold.schemas import TABLE_SCHEMAS
from ledgerfold.sources.journal import Journal
from ledgerfold.sources.stored import StoredTable
from ledgerfold.streaming import expected_sql
from ledgerfold.streaming.arrivals import TriggerConfig
from tests import awkward_data
from tests.event_log import rows_read
from tests.support import assert_matches_sql, query, write_rows

# Each streaming job's source table and optional side output: (table, columns, expected FROM clause).
STREAMS = {
    "stream_merchant_refresh": ("card_trans", None),
    "stream_window_totals": ("card_trans", None),
    "stream_new_parties": (
        "card_trans",
        ("new_party_feed", "party_id", f"({expected_sql.STREAM_NEW_PARTIES})"),
    ),
    "stream_dedup_ingest": (
        "card_trans",
        (
            "invalid_deliveries",
            "trans_id, usd_amt",
            f"card_trans WHERE ({IS_VALID}) IS NOT TRUE",
        ),
    ),
    "stream_replace_upsert": (
        "merchant_loads",
        ("keyless_loads", "*", "merchant_loads WHERE party_id IS NULL"),
    ),
    "stream_line_ingest": (
        "merchant_lines",
        (
            "unparsed_lines",
            "line_id, line, verdict",
            f"merchant_lines JOIN ({expected_sql.STREAM_LINE_INGEST}) USING (line_id)"
            " WHERE verdict != 'accepted'",
        ),
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_is_idempotent_across_restarts_and_replays(
    spark, tmp_path, monkeypatch, job
):
    source_table, side_output = STREAMS[job]
    tables = awkward_data.make_tables()
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    rows = tables[source_table]
    random.Random(1).shuffle(rows)

    def write_input_file(name, part, part_rows):
        write_rows(
            data_dir / f"{name}.parquet" / f"{part}.parquet",
            part_rows,
            TABLE_SCHEMAS[name],
        )

    def run_stream():
        one_file_per_batch = TriggerConfig(bytes_per_batch=1)
        return getattr(jobs, job)(
            spark, str(data_dir), str(output_dir), pace=one_file_per_batch
        )

    write_input_file("card_merchants", 0, tables["card_merchants"])
    write_input_file(source_table, 0, rows[0::3])
    run_stream()
    write_input_file(source_table, 1, rows[1::3])
    write_input_file(source_table, 2, rows[2::3])

    original_add = Journal.add

    def fail_after_commit(journal, number, entry):
        original_add(journal, number, entry)
        raise RuntimeError(
            "made-up stop, before the stream has recorded the batch as done"
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Journal, "add", fail_after_commit)
        run_stream()

    assert_matches_sql(run_stream(), data_dir, getattr(expected_sql, job.upper()))
    assert not spark.streams.active
    if side_output:
        name, columns, from_clause = side_output
        stored_df = (
            StoredTable(spark, str(output_dir / name))
            .read()
            .select(columns.split(", "))
        )
        assert_matches_sql(stored_df, data_dir, f"SELECT {columns} FROM {from_clause}")


@pytest.mark.parametrize(
    ("job", "largest_table"),
    [
        ("stream_dedup_ingest", "deliveries"),
        ("stream_merchant_refresh", "merchant_summaries"),
        ("stream_new_parties", "known_parties"),
    ],
)
def test_small_late_batch_avoids_full_table_scan(
    spark, sample_dir, tmp_path, job, largest_table
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def write_input_file(name, part, filter_sql):
        rows = query(sample_dir, f"FROM {name} {filter_sql}").to_pylist()
        write_rows(
            data_dir / f"{name}.parquet" / f"{part}.parquet", rows, TABLE_SCHEMAS[name]
        )

    def run_stream():
        return getattr(jobs, job)(
            spark, str(data_dir), str(output_dir), pace=TriggerConfig(1)
        )

    write_input_file("card_merchants", 0, "")
    for part in range(3):
        write_input_file("card_trans", part, f"WHERE hash(trans_id) % 3 = {part}")
    run_stream()
    single_row_filter = (
        f"WHERE {IS_VALID} AND transaction_posted_dt = '2026-03-02' LIMIT 1"
    )
    write_input_file("card_trans", "late", single_row_filter)

    rows_scanned = rows_read(spark, run_stream)

    assert (
        0
        < rows_scanned
        < StoredTable(spark, str(output_dir / largest_table)).row_count() / 5
    )
    assert_matches_sql(run_stream(), data_dir, getattr(expected_sql, job.upper()))


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    rows = awkward_data.make_tables()["card_trans"]
    data_dir = tmp_path / "in"
    recent_file, old_file = (
        data_dir / "card_trans.parquet" / f"{name}.parquet" for name in "ab"
    )
    write_rows(recent_file, rows[::2], TABLE_SCHEMAS["card_trans"])
    jobs.stream_window_totals(spark, str(data_dir), str(tmp_path / "out"))
    write_rows(old_file, rows[1::2], TABLE_SCHEMAS["card_trans"])
    old_mtime = recent_file.stat().st_mtime - 365 * 24 * 3600
    os.utime(old_file, (old_mtime, old_mtime))

    totals_df = jobs.stream_window_totals(spark, str(data_dir), str(tmp_path / "out"))

    assert_matches_sql(totals_df, data_dir, expected_sql.STREAM_WINDOW_TOTALS)


def test_stream_with_trigger_interval_processes_files_until_stopped(spark, tmp_path):
    rows = awkward_data.make_tables()["card_trans"]
    data_dir = tmp_path / "in"

    def write_input_file(part):
        file_path = data_dir / "card_trans.parquet" / f"{part}.parquet"
        hidden_path = file_path.with_name("_unfinished")
        write_rows(hidden_path, rows[part::2], TABLE_SCHEMAS["card_trans"])
        hidden_path.rename(file_path)

    write_input_file(0)
    with ThreadPoolExecutor() as pool:
        dirs = str(data_dir), str(tmp_path / "out")
        future = pool.submit(
            jobs.stream_merchant_refresh,
            spark,
            *dirs,
            pace=TriggerConfig(0, "1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            stream.processAllAvailable()
            write_input_file(1)
            # Wait twice: a file listing that began before the write may end the first wait early.
            stream.processAllAvailable()
            stream.processAllAvailable()
        finally:
            stream.stop()

    assert_matches_sql(future.result(), data_dir, expected_sql.STREAM_MERCHANT_REFRESH)


def test_stream_leaves_session_settings_unchanged(spark, empty_dir):
    settings_before = spark.conf.getAll

    jobs.stream_window_totals(spark, empty_dir)

    assert spark.conf.getAll == settings_before
