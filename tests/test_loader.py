"""Tests for the loader CLI and its handling of config and SQL files."""

from datetime import date

import pytest

from ledgerfold import cli
from ledgerfold.schemas import BIGINT, DATE, TEXT, schema_of
from ledgerfold.sources.stored import StoredTable
from tests.support import collect_sorted_rows, write_rows

SALES_SQL = """
SELECT shop, sum(amount) AS total, day(DATE '{{start_date}}') AS from_day
FROM sales
WHERE sold_on >= DATE '{{start_date}}' AND sold_on < DATE '{{end_date}}'
GROUP BY shop;
"""


@pytest.fixture
def files(tmp_path):
    """Return config and SQL file paths. Shop a has sales on January 1-6, shop b on January 2."""
    sales = [("a", day, 10 ** (day - 1)) for day in range(1, 7)] + [
        ("b", 2, 7),
        (None, 20, 1),
    ]
    write_rows(
        tmp_path / "in" / "sales.parquet",
        [
            {"shop": shop, "sold_on": date(2026, 1, day), "amount": amount}
            for shop, day, amount in sales
        ],
        schema_of(shop=TEXT, sold_on=DATE, amount=BIGINT),
    )
    config_path = tmp_path / "sales.toml"
    sql_path = tmp_path / "sales.sql"
    sql_path.write_text(SALES_SQL)
    config_path.write_text(f"""
        job.name = "sales"
        dates = {{ start = 2026-01-01, end = 2026-01-05 }}
        source = {{ folder = "{tmp_path}/in", tables = ["sales"] }}
        target = {{ folder = "{tmp_path}/out", key = ["shop"] }}
    """)
    return config_path, sql_path


def test_cli_runs_load_from_sql_file(spark, files, tmp_path):
    assert cli.main(["load", *map(str, files), "--set", "dates.start=2026-01-04"]) == 0

    assert collect_sorted_rows(StoredTable(spark, str(tmp_path / "out")).read()) == [
        ("a", 1000, 4)
    ]


def test_cli_reports_invalid_config(files, capsys):
    assert (
        cli.main(["load", *map(str, files), "--set", "target.key=[]"])
        == cli.EXIT_USAGE_ERROR
    )

    assert "target.key" in capsys.readouterr().err
