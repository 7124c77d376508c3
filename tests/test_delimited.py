"""Tests for writing and parsing delimited records. All data, valid or malformed, is synthetic."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest

from ledgerfold import jobs
from ledgerfold.functions.delimited import Dialect, encode_record
from ledgerfold.operators.records import parse_records
from ledgerfold.schemas import BIGINT, TEXT, schema_of
from ledgerfold.sources.delimited import read_delimited, write_lines
from tests.support import (
    get_file_mtimes,
    make_df,
    row_counts,
    collect_rows,
    collect_values,
)


@pytest.fixture
def random_texts(spark):
    rng = random.Random(3)
    tokens = [*",;|\"'\\ \t\r\n\0#aN", "\r\n", '""', "\\N", "é", " ", "\U0001f6d2"]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(6)))] * 9]
        )

    rows = [(n, generate_text(), generate_text()) for n in range(3000)]
    return make_df(spark, "id bigint, a string, b string", *rows)


def test_encode_record_formats_values_with_minimal_quoting(spark):
    df = make_df(
        spark,
        "`odd.name` string, amount decimal(38,18), day date, flag boolean",
        (' a"b ', Decimal(0), date(987, 6, 5), True),
        ("", None, None, None),
    )

    assert collect_values(df, encode_record(df.schema)) == [
        '" a""b ",0.000000000000000000,0987-06-05,true',
        ",\\N,\\N,\\N",
    ]
    assert (
        '-"0987-06-05"-'
        in collect_values(df, encode_record(df.schema, Dialect("-")))[0]
    )


@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
def test_delimited_files_round_trip(spark, tmp_path, random_texts, delimiter):
    dialect = Dialect(delimiter)
    export_dir = str(tmp_path / "export")
    lines_df = random_texts.select(
        encode_record(random_texts.schema, dialect).alias("line")
    )
    write_lines(lines_df, export_dir, shards=3)

    result_df = read_delimited(spark, export_dir, random_texts.schema, dialect)

    assert row_counts(result_df) == row_counts(random_texts.replace("\\N", None))


@pytest.mark.parametrize(
    "dialect",
    [Dialect(quote_null_token=True), Dialect(";", "", "'", "'", quote_null_token=True)],
)
def test_records_round_trip_exactly_when_null_token_is_quoted(random_texts, dialect):
    lines_df = random_texts.select(
        encode_record(random_texts.schema, dialect).alias("line")
    )

    parsed_df = parse_records(lines_df, random_texts.schema, "id", dialect)

    assert row_counts(parsed_df.select(random_texts.columns)) == row_counts(
        random_texts
    )


def test_parses_very_long_fields(spark):
    text = 'a,"\n' * 200_000
    df = make_df(spark, "key string, text string", ("k", text))
    lines_df = df.select(encode_record(df.schema).alias("line"))

    assert collect_values(parse_records(lines_df, df.schema, "key"), "text") == [text]


def test_rejected_records_include_reason(spark):
    lines_df = make_df(
        spark, "line string", *zip(['k,"1"', '"k,1', "k,1,", "k,-1", "\\N,1", "\\N,x"])
    )

    parsed_df = parse_records(lines_df, schema_of(key=TEXT, n=BIGINT), "key")

    assert collect_rows(parsed_df.select("verdict", "reason")) == [
        ("accepted", None),
        ("malformed", "not 2 bare or wholly quoted fields"),
        ("malformed", "not 2 bare or wholly quoted fields"),
        ("malformed", "n is no bigint"),
        ("null_key", "key is null"),
        ("malformed", "n is no bigint"),
    ]


@pytest.mark.parametrize(
    "options",
    [{"delimiter": "||"}, {"quote": ""}, {"delimiter": '"'}, {"null_token": "a,b"}],
)
def test_dialect_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Dialect(**options)


def test_read_delimited_rejects_formats_that_cannot_round_trip(spark, tmp_path):
    with pytest.raises(ValueError, match="two fields or more"):
        read_delimited(spark, str(tmp_path), schema_of(a=TEXT))
    with pytest.raises(ValueError, match="quotes are doubled"):
        read_delimited(
            spark, str(tmp_path), schema_of(a=TEXT, b=TEXT), Dialect(escape="\\")
        )


def test_encode_record_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="names"):
        encode_record(make_df(spark, "names array<string>").schema)


def test_rollup_export_writes_complete_records_to_each_shard(
    spark, sample_dir, tmp_path
):
    lines_df = jobs.merchant_rollup_export(spark, sample_dir, str(tmp_path), shards=5)

    shards = list(tmp_path.glob("*/part-*"))
    records = []
    for shard in shards:
        assert shard.read_bytes().endswith(b"\n")
        with shard.open(encoding="utf-8", newline="") as file:
            records += csv.reader(file, strict=True)
    assert len(shards) == 5
    assert sorted(records) == sorted(csv.reader(collect_values(lines_df, "line")))
    assert {len(record) for record in records} == {55}
    original_mtimes = get_file_mtimes(shards[0].parent)
    jobs.merchant_rollup_export(spark, sample_dir, str(tmp_path), shards=1)
    assert get_file_mtimes(shards[0].parent) == original_mtimes
    assert len(list(tmp_path.glob("*_2/part-*"))) == 1
