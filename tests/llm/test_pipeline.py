"""End-to-end test of all five pipeline stages. The email address and texts are synthetic."""

import pytest

import corpus_pipeline
from ledgerfold.llm import corpus
from ledgerfold.operators import skew
from tests.llm.support import write_documents_table, collect_sorted_by_id, generate_text
from tests.support import make_df, session_settings


@pytest.fixture(params=["broadcast", "salted"])
def joins(request, spark, monkeypatch):
    """Parametrize over broadcast joins (small corpus) and salted joins (too large to broadcast)."""
    settings = {}
    if request.param == "salted":
        monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", -1)
        monkeypatch.setattr(skew, "ROWS_PER_PIECE", 1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with session_settings(spark, settings):
        yield


def test_pipeline_keeps_and_encodes_only_clean_documents(spark, tmp_path, joins):
    clean_texts = [generate_text(n, 200) for n in range(150)]
    benchmark_text = generate_text(999, 30)
    texts_to_drop = {
        "shouting": generate_text(200, 200).upper().replace(" ", "!! "),
        "empty": None,
        "copy": clean_texts[0],
        "near copy": clean_texts[1].replace(".", ", too.", 1),
        "leak": f"{clean_texts[2][:400]} {benchmark_text} {clean_texts[3][:400]}",
    }
    clean_texts[4] += " ann@example.org"
    input_dir = write_documents_table(
        spark, tmp_path, clean_texts + list(texts_to_drop.values())
    )
    labels_df = make_df(
        spark, "doc_id long, quality int, toxic int", *((n, 1, 0) for n in range(150))
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    benchmark_df = make_df(spark, "item_id long, text string", (1, benchmark_text))
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, input_dir))

    assert [row["doc_id"] for row in rows] == list(range(150))
    assert rows[4]["decoded"].endswith("[</w> email</w> ]</w>")
    assert all(row["n_tokens"] == len(row["token_ids"]) > 200 for row in rows)
