"""Tests for stored tables, the sandbox, the audit log and the shared directory."""

import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ledgerfold import workspace
from ledgerfold.sources import stored
from ledgerfold.sources.audit import AuditLog
from ledgerfold.sources.journal import ConcurrentWriteError, Journal
from ledgerfold.sources.sandbox import Sandbox
from ledgerfold.sources.stored import StoredTable
from tests.event_log import shuffled_rows_per_task
from tests.support import (
    with_failing_column,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key int, text string", *values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "odd [name] {x}"))
    table.overwrite(rows((1, "a"), (2, "b")))
    return table


@pytest.mark.parametrize(
    "write",
    [
        StoredTable.overwrite,
        StoredTable.append,
        lambda table, rows: table.upsert(rows, ["key"]),
        lambda table, rows: table.patch(rows, ["key"]),
        lambda table, rows: table.upsert(rows, ["key"], keep_other_columns=True),
    ],
)
def test_failed_write_leaves_table_unchanged(table, rows, write):
    with pytest.raises(PySparkException, match="made-up failure"):
        write(table, with_failing_column(rows((2, "x")), "text"))

    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    write(table, rows((2, "x")))
    assert (2, "x") in collect_sorted_rows(table.read())


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.where("key = 1"))

    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_versions_store_absolute_paths(spark, tmp_path, rows):
    rows((1, "a")).write.parquet(str(tmp_path / "initial"))
    relative_path = os.path.relpath(tmp_path)

    table = StoredTable(spark, f"{relative_path}/table")
    table.create(rows().schema, initial=f"{relative_path}/initial").append(
        rows((2, "b"))
    )

    assert [
        path.startswith(f"file:{tmp_path}/") for path in table.version().folders
    ] == [True] * 2


def test_append_does_not_rewrite_existing_files(table, rows, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    table.append(rows((2, "b")).select("text", "key"))

    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (2, "b")]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_partition_overwrite_is_atomic_and_leaves_no_stale_data(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "odd [name]"))
    key = col("key")
    table.replace_parts(rows((-1, "kept"), (1, "a"), (2, "b")), key, ())
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace_parts(with_failing_column(rows((2, "x")), "text"), key, [-1, 2])
    assert table.row_count() == 3

    table.replace_parts(rows(), key, [1])
    for _ in range(2):
        table.replace_parts(rows((3, "c")), key, range(2, 10))

    assert collect_sorted_rows(table.read()) == [(-1, "kept"), (3, "c")]
    assert collect_sorted_rows(table.read_parts([3, 4])) == [(3, "c")]
    assert (len(table.version().folders), len(table.unused_folders(0))) == (2, 3)


def test_small_upsert_does_not_shuffle(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(spark.range(5_000).selectExpr("int(id) AS key", "'stored' AS text"))

    shuffled_counts = shuffled_rows_per_task(
        spark, lambda: table.upsert(rows((1, "new")), ["key"])
    )

    assert sum(shuffled_counts) == 0
    assert collect_sorted_rows(table.read().groupBy("text").count()) == [
        ("new", 1),
        ("stored", 4_999),
    ]


def test_patches_apply_in_order_and_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PATCHES", 3)
    for i in range(5):
        table.patch(rows((2, f"patch {i}"), (10 + i % 2, str(i))), ["key"])

    expected = [(1, "a"), (2, "patch 4"), (10, "4"), (11, "3")]
    assert collect_sorted_rows(table.read()) == expected
    assert len(table.version().patches) == 2
    table.append(rows((11, "appended")))
    assert collect_sorted_rows(table.read()) == [*expected, (11, "appended")]


def test_restore_reverts_rows_and_metadata_without_writing_data_files(
    table, rows, tmp_path
):
    table.upsert(rows((2, "good")), ["key"], {"batch": 1})
    table.patch(rows((2, "bad"), (3, "bad")), ["key"], {"batch": 2})
    mtimes_before = get_file_mtimes(tmp_path, "*.parquet")

    table.restore(1)

    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "good")]
    assert table.note("batch") == 1
    assert [version.number for version in table.history()] == [3, 2, 1, 0]
    assert get_file_mtimes(tmp_path, "*.parquet") == mtimes_before


def test_unused_folders_lists_only_table_owned_folders_of_expired_versions(
    spark, tmp_path, rows
):
    initial_path = str(tmp_path / "initial")
    rows((1, "a")).write.parquet(initial_path)
    table = StoredTable(spark, str(tmp_path / "table")).create(
        rows().schema, initial=initial_path
    )
    table.patch(rows((2, "b")), ["key"])
    table.upsert(rows((3, "c")), ["key"])
    table.append(rows((4, "d")))

    assert table.unused_folders(earlier_versions=2) == []
    old_version = table.version(1)
    assert table.unused_folders(earlier_versions=0) == sorted(
        old_version.folders + old_version.patches
    )
    assert all(folder.startswith(table.path) for folder in old_version.folders)


def test_write_based_on_stale_version_is_rejected(table, rows):
    read_version = table.version().number
    table.append(rows((3, "from another job")))

    with pytest.raises(ConcurrentWriteError):
        table.overwrite(table.read(read_version), after=read_version)
    assert table.row_count() == 3


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    num_writers, num_versions = 4, 100
    barrier = Barrier(num_writers)

    def try_commits(writer):
        journal = Journal(spark, str(tmp_path))
        for version in range(num_versions):
            barrier.wait(timeout=60)
            try:
                journal.add(version, {"writer": writer})
            except ConcurrentWriteError:
                continue
            yield version, writer

    with ThreadPoolExecutor(num_writers) as pool:
        commits = sorted(
            sum(
                pool.map(lambda writer: list(try_commits(writer)), range(num_writers)),
                [],
            )
        )

    journal = Journal(spark, str(tmp_path))
    assert journal.last_number() == num_versions - 1
    assert commits == [
        (version, journal.entry(version)["writer"]) for version in range(num_versions)
    ]


def test_sandbox_creation_is_atomic(spark, tmp_path, rows):
    path = str(tmp_path / "sandbox")
    with pytest.raises(LookupError):
        Sandbox.open(spark, path)
    for _ in range(2):
        Sandbox.create(path, rows((1, "staged")), rows((1, "stored")))
    with pytest.raises(PySparkException):
        Sandbox.create(
            path, rows((2, "newer")), with_failing_column(rows((2, "newer")), "text")
        )

    sandbox = Sandbox.open(spark, path)
    sandbox.working.upsert(rows((1, "tried")), ["key"])

    assert [collect_sorted_rows(table.read()) for table in sandbox] == [
        [(1, "staged")],
        [(1, "stored")],
        [(1, "tried")],
    ]


def test_audit_log_records_attempts_and_reraises_failures(spark, tmp_path, table, rows):
    audit_log = AuditLog(spark, str(tmp_path / "audit"))
    with pytest.raises(RuntimeError), audit_log.attempt("job", table.row_count):
        raise RuntimeError("made-up failure")
    with audit_log.attempt("job", table.row_count):
        table.append(rows((3, "c")))

    entries_df = (
        audit_log.read().where("initial_ts <= final_ts").drop("initial_ts", "final_ts")
    )
    assert collect_sorted_rows(entries_df) == [
        (1, "job", 2, None, None, "FAILED", "RuntimeError: made-up failure"),
        (2, "job", 2, 3, 1, "SUCCESS", None),
    ]


def test_concurrent_jobs_get_unique_audit_ids(spark, tmp_path):
    audit_log = AuditLog(spark, str(tmp_path / "audit"))

    def run_job():
        with audit_log.attempt("job", lambda: 0):
            pass

    workspace.run_concurrently(spark, *[run_job] * 4)

    assert collect_sorted_rows(audit_log.read().select("audit_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = workspace.materialize(rows((1, "a"))).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_root_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_root(spark)
