"""Tests that all operators and stages handle nulls, duplicates, column conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, isnull, lit

import corpus_pipeline
from ledgerfold.llm.decontamination import find_contamination
from ledgerfold.llm.licenses import find_licenses
from ledgerfold.llm.near_duplicates import find_near_duplicates
from ledgerfold.llm.personal_data import find_personal_data
from ledgerfold.llm.quality import classify_quality
from ledgerfold.llm.queries import default_tokenizer_file
from ledgerfold.llm.repeated_passages import (
    cut_repeated_passages,
    remove_repeated_passages,
)
from ledgerfold.llm.repetition import drop_repetitive, measure_repetition
from ledgerfold.llm.secret_scan import find_secrets, mask_secrets
from ledgerfold.llm.tokens import encode_texts
from tests.llm.support import DOCUMENTS_DDL, EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, collect_values

OPERATORS = {
    "personal data": find_personal_data,
    "near duplicates": find_near_duplicates,
    "quality": lambda docs: classify_quality(docs, docs),
    "repetition": measure_repetition,
    "repeated passages": remove_repeated_passages,
    "tokens": lambda docs: encode_texts(docs, default_tokenizer_file(), decoded=True),
    "contamination": lambda docs: find_contamination(
        docs, docs.where("doc_id < 100").withColumn("item_id", col("doc_id"))
    ),
    "secrets": find_secrets,
    "licenses": find_licenses,
}

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = """
    key count node digest kept spans start end length window matches first_key bin removed
""".split()


@pytest.fixture
def odd_docs(spark):
    rows = [
        (doc_id, text, "en", "test", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, generate_text(1), None, None, None)] * 2 + [
        (50, generate_text(2), "en", "test", 0)
    ]
    rows += [
        (None, generate_text(3), "en", "test", 0),
        (None,) * 5,
        (100, generate_text(4, 200_000), "en", "", 0),
    ]
    docs = make_df(spark, DOCUMENTS_DDL, *rows)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


@pytest.mark.parametrize("operator", OPERATORS)
def test_report_has_one_row_per_input_row(odd_docs, operator):
    report = OPERATORS[operator](odd_docs).toArrow()
    empty_report = OPERATORS[operator](odd_docs.limit(0)).toArrow()

    assert Counter(report["doc_id"].to_pylist()) == Counter(
        collect_values(odd_docs, "doc_id")
    )
    assert (empty_report.num_rows, empty_report.column_names) == (
        0,
        report.column_names,
    )


@pytest.mark.parametrize(
    ("stage", "rows_dropped"),
    [
        (corpus_pipeline.filter_quality, 4),
        (corpus_pipeline.deduplicate, 3),
        (corpus_pipeline.decontaminate, 2),
        (corpus_pipeline.mask, 0),
    ],
)
def test_stage_preserves_input_columns(spark, odd_docs, tmp_path, stage, rows_dropped):
    labels_df = make_df(
        spark, "doc_id long, quality int, toxic int", (None, 1, 0), (3, None, None)
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = make_df(
        spark, "item_id long, text string", (None, generate_text(1, 20)), (1, None)
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = stage(spark, odd_docs, str(tmp_path))

    assert result_df.dtypes == odd_docs.dtypes
    assert collect_values(result_df, concat(*CONFLICTING_COLUMN_NAMES)) == (
        ["clash" * len(CONFLICTING_COLUMN_NAMES)] * (odd_docs.count() - rows_dropped)
    )
    assert stage(spark, odd_docs.limit(0), str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("rewrite", "rows_dropped"),
    [(mask_secrets, 0), (drop_repetitive, 2), (cut_repeated_passages, 0)],
)
def test_rewrite_preserves_input_columns(odd_docs, rewrite, rows_dropped):
    result_df = rewrite(odd_docs)

    assert result_df.dtypes == odd_docs.dtypes
    assert collect_values(result_df, concat(*CONFLICTING_COLUMN_NAMES)) == (
        ["clash" * len(CONFLICTING_COLUMN_NAMES)] * (odd_docs.count() - rows_dropped)
    )
    assert collect_values(result_df, isnull("text")).count(True) == 2
    assert rewrite(odd_docs.limit(0)).count() == 0
