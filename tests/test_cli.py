"""Test the CLI commands for built-in jobs and stored tables."""

import pytest

from ledgerfold import cli, jobs
from ledgerfold.sources.stored import StoredTable
from tests.support import make_df, collect_rows, collect_sorted_rows


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Provide a helper that runs a job with ``--set`` overrides and returns its saved result."""

    def run_job(job, *assignments):
        output_path = str(tmp_path / "result")
        options = [f"--set={assignment}" for assignment in assignments]
        assert cli.main(["run", job, sample_dir, *options, "--save", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_job


def test_job_accepts_options(run):
    assert run("hot_party_report", "top=3").count() == 3


@pytest.mark.parametrize(
    ("job", "assignment", "complaint"),
    [
        ("hot_party_report", "top.size=3", "no option top.size"),
        ("target_integrity_report", "target=nowhere", "no stored table at nowhere"),
        ("batching_loss_report", "windows.days=0", "at least one day"),
    ],
)
def test_invalid_options_report_usage_error(spark, capsys, job, assignment, complaint):
    assert cli.main(["run", job, "data", "--set", assignment]) == cli.EXIT_USAGE_ERROR

    assert complaint in capsys.readouterr().err


def test_jobs_are_listed_and_described(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)

    assert cli.main(["describe", "hot_party_report"]) == 0
    assert "top = 100" in capsys.readouterr().out


def test_versions_are_listed_and_restored(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path / "table"))
    table.overwrite(make_df(spark, "text string", ("good",)))
    table.overwrite(make_df(spark, "text string", ("bad",)), {"batch": 7})

    assert cli.main(["restore", table.path, "5"]) == cli.EXIT_USAGE_ERROR
    assert cli.main(["versions", str(tmp_path / "no table")]) == cli.EXIT_USAGE_ERROR
    assert cli.main(["restore", table.path, "0"]) == 0
    assert cli.main(["versions", table.path]) == 0
    assert cli.main(["unused", table.path, "--keep", "0"]) == 0

    assert collect_rows(table.read()) == [("good",)]
    assert capsys.readouterr().out.splitlines() == [
        "version 2",
        "version 1, batch: 7",
        "version 0",
        *table.version(1).folders,
    ]


def test_compact_rewrites_table_as_plain_parquet(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path))
    table.append(make_df(spark, "key int, text string", (1, "a"), (2, "b")))
    table.patch(make_df(spark, "key int, text string", (2, "c")), ["key"], {"batch": 7})

    assert cli.main(["compact", table.path]) == 0

    compacted = spark.read.parquet(capsys.readouterr().out.strip())
    assert (
        collect_sorted_rows(compacted)
        == collect_sorted_rows(table.read())
        == [(1, "a"), (2, "c")]
    )
    assert table.note("batch") == 7


def test_verify_compares_copy_with_source(spark, tmp_path):
    source = str(tmp_path / "source")
    copy = str(tmp_path / "copy")
    make_df(spark, "day int, text string", (1, "a"), (2, "b"), (2, "b")).write.parquet(
        source
    )
    spark.read.parquet(source).distinct().write.parquet(copy)

    assert cli.main(["verify", source, source]) == 0
    assert cli.main(["verify", source, copy, "--by", "day"]) == cli.EXIT_TABLES_DIFFER
