"""Test chains of SQL jobs that depend on each other's target tables."""

import pytest

from ledgerfold import cli
from ledgerfold.sources.stored import StoredTable
from tests.support import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs ``name=(sql, *dependencies)`` jobs and returns the exit code."""

    def run_chain(**queries):
        for name, (sql, *dependencies) in queries.items():
            (tmp_path / f"{name}.sql").write_text(sql)
            (tmp_path / f"{name}.toml").write_text(f"""
                job.name = "{name}"
                source.tables = {dependencies}
                target = {{ folder = "{tmp_path}/out/{name}", key = ["id"] }}
            """)
        files = [str(tmp_path / f"{name}.sql") for name in queries]
        return cli.main(["chain", f"{tmp_path}/out/status", *files])

    return run_chain


def test_failure_blocks_only_downstream_jobs_and_restart_skips_completed_jobs(
    spark, tmp_path, run
):
    def get_table(name):
        return StoredTable(spark, f"{tmp_path}/out/{name}")

    def get_statuses():
        return dict(
            collect_rows(get_table("status").read().select("job_name", "run_status"))
        )

    queries = {
        "last": ("SELECT id, n + 100 AS n FROM middle", "middle"),
        "middle": ("SELECT id, missing_column AS n FROM first", "first"),
        "aside": ("SELECT id, n FROM first", "first"),
        "first": ("SELECT 1 AS id, 1 AS n",),
    }

    assert run(**queries) == cli.FILES_FAILED
    assert get_statuses() == dict(
        first="SUCCESS", aside="SUCCESS", middle="FAILED", last="BLOCKED"
    )
    assert not get_table("last").exists()

    queries["middle"] = ("SELECT id, n + 10 AS n FROM first", "first")
    assert run(**queries) == 0
    assert set(get_statuses().values()) == {"SUCCESS"}
    assert [get_table(name).version().number for name in queries] == [0] * 4

    assert run(**queries) == 0
    assert [get_table(name).version().number for name in queries] == [1] * 4
    assert collect_rows(get_table("last").read()) == [(1, 111)]


def test_rejects_circular_dependency_before_any_write(run, tmp_path, capsys):
    exit_code = run(free=("SELECT 1 AS id",), a=("FROM b", "b"), b=("FROM a", "a"))

    assert exit_code == cli.EXIT_USAGE_ERROR
    assert "Circular" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
