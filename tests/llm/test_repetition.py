"""Test repetition metrics against brute-force n-gram and line counts."""

import random
import re
from collections import defaultdict

from ledgerfold.llm.queries import repetition_report
from ledgerfold.llm.repetition import (
    MAX_LINE_SHARE,
    MAX_NGRAM_SHARES,
    drop_repetitive,
    measure_repetition,
)
from ledgerfold.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    make_documents,
    collect_sorted_by_id,
    sample_texts,
)
from tests.support import physical_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(words, length, skip_first):
    ngram_starts = defaultdict(list)
    for start in range(len(words) - length + 1):
        ngram_starts[tuple(words[start : start + length])].append(start)
    repeats = (
        starts[skip_first:] for starts in ngram_starts.values() if len(starts) > 1
    )
    return {
        start + offset
        for starts in repeats
        for start in starts
        for offset in range(length)
    }


def expected_row(doc_id, text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    word_chars = len("".join(words))
    n_repeat_words = len(covered(words, 5, False))
    dup_line_chars = len("".join(WORD.findall(" ".join(dup_lines))))
    dup_chars = {
        n: sum(len(words[i]) for i in covered(words, n, True)) for n in MAX_NGRAM_SHARES
    }
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    within_limits = all(
        dup_chars[n] <= share * word_chars for n, share in MAX_NGRAM_SHARES.items()
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and within_limits
        and dup_line_chars <= MAX_LINE_SHARE * word_chars,
        "dup_line_chars": dup_line_chars,
        **{f"dup_chars_{n}": count for n, count in dup_chars.items()},
    }


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "bé ", "#|\n", "\n", "w" * 60 + " "]
    random_texts = ["".join(rng.choices(fragments, k=count)) for count in range(150)]
    texts = [*sample_texts(sample_dir)[:400], *EDGE_CASE_TEXTS, *random_texts]

    rows = collect_sorted_by_id(
        repetition_report(spark, write_documents_table(spark, tmp_path, texts))
    )

    assert rows == [
        expected_row(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_text_is_repetitive_only_above_threshold(spark):
    docs = make_documents(spark, ["aa\nbbbbbb\naa", "aa\nbbbbb\naa"])

    assert [
        row["is_repetitive"] for row in collect_sorted_by_id(measure_repetition(docs))
    ] == [False, True]


def test_filter_drops_only_repetitive_rows_without_shuffle(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    non_repetitive = measure_repetition(docs).where("NOT is_repetitive")

    filtered = drop_repetitive(docs)

    assert collect_sorted_by_id(filtered) == collect_sorted_by_id(
        docs.join(non_repetitive, "doc_id", "left_semi")
    )
    assert 0 < filtered.count() < docs.count()
    assert "Exchange" not in physical_plan(filtered)
