"""Tests for filtering documents by a key set that is too large to broadcast."""

import pytest
from pyspark.sql.functions import lit

from ledgerfold.llm import corpus
from tests.event_log import shuffled_rows_per_task
from tests.support import make_df, row_counts, session_settings

ROWS = 10_000
IS_LISTED = "nvl(doc_id, 0) % 100 = 0"

SELECTIONS = {
    "in": (corpus.rows_in, IS_LISTED),
    "not in": (corpus.rows_not_in, f"NOT {IS_LISTED}"),
    "picked": (
        lambda docs, keys: corpus.picked(
            docs, keys.select("key.doc_id"), "doc_id", "left_semi"
        ),
        f"{IS_LISTED} AND doc_id IS NOT NULL",
    ),
}


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", -1)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(ROWS)]
    rows += [rows[0], rows[1], (None, None), (None, "no id"), (ROWS + 1, None)]
    conflicting_columns = dict.fromkeys(["key", "word", "bits"], lit("clash"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield corpus.stored(
            make_df(spark, "doc_id long, text string", *rows).withColumns(
                conflicting_columns
            )
        )


@pytest.fixture
def keys(docs):
    return corpus.stored(docs.where(IS_LISTED).select(corpus.row_key().alias("key")))


@pytest.mark.parametrize("selection", SELECTIONS)
def test_shuffles_few_unmatched_documents(spark, docs, keys, selection):
    select, condition = SELECTIONS[selection]
    selected_df = select(docs, keys)

    shuffled_row_count = sum(shuffled_rows_per_task(spark, selected_df.toArrow))

    assert row_counts(selected_df) == row_counts(docs.where(condition))
    assert 0 < shuffled_row_count < ROWS / 25


@pytest.mark.parametrize("selection", SELECTIONS)
def test_saturated_filter_does_not_change_results(docs, keys, monkeypatch, selection):
    select, condition = SELECTIONS[selection]
    monkeypatch.setattr(corpus, "_MAX_FILTER_WORDS", 1)

    assert row_counts(select(docs, keys)) == row_counts(docs.where(condition))


def test_left_join_keeps_unmatched_documents(docs):
    notes_df = (
        docs.where("doc_id % 100 = 0")
        .selectExpr("doc_id", "-doc_id AS note")
        .distinct()
    )

    joined_df = corpus.picked(docs, notes_df, "doc_id", "left")

    assert row_counts(joined_df) == row_counts(docs.join(notes_df, "doc_id", "left"))


def test_empty_key_set_matches_no_documents(docs, keys):
    assert corpus.rows_in(docs, keys.limit(0)).count() == 0
    assert corpus.rows_not_in(docs, keys.limit(0)).count() == docs.count()
