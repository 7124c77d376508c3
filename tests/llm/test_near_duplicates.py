"""Tests for near-duplicate detection against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerfold.llm import corpus
from ledgerfold.llm.minmax_hash import permutation_multipliers, compute_signature
from ledgerfold.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ledgerfold.llm.queries import near_duplicate_report
from ledgerfold.operators import skew
from tests.event_log import shuffled_rows_per_task
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    sample_texts,
    words,
)
from tests.support import (
    FIXED_SHUFFLE_SETTINGS,
    make_df,
    session_settings,
    collect_sorted_rows,
)


def compare_all_pairs(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and component_ids[a] != component_ids[b]
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                min_id, max_id = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in enumerate(component_ids)
    ]


def apply_random_edits(tokens, rng, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return edited


def texts_near_the_threshold():
    """Generate clusters and chains of edited copies, plus texts dominated by a shared passage."""
    rng = random.Random(1)
    token_lists = [
        apply_random_edits(words(n % 4, 120), rng, rng.randint(1, 12))
        for n in range(160)
    ]
    token_lists.append(words(9, 100))
    for _ in range(40):
        token_lists.append(apply_random_edits(token_lists[-1], rng, 2))
    token_lists += [words(10, 90) + words(100 + n, 5 + n) for n in range(40)]
    rng.shuffle(token_lists)
    return [" ".join(tokens) for tokens in token_lists]


def test_report_matches_pairwise_reference(spark, sample_dir, tmp_path):
    boundary_texts = ["a b c d e", "A B C D E F", "g h i j", "g h i j k"]
    texts = [*sample_texts(sample_dir), *EDGE_CASE_TEXTS, *texts_near_the_threshold()]
    texts += boundary_texts

    rows = collect_sorted_by_id(
        near_duplicate_report(spark, write_documents_table(spark, tmp_path, texts))
    )

    assert rows == compare_all_pairs(texts, 2)
    assert [row["kept"] for row in rows[-4:]] == [True, False, True, True]


def test_five_word_shingles_match_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2)
    texts = [*texts_near_the_threshold(), *EDGE_CASE_TEXTS]

    with session_settings(spark, FIXED_SHUFFLE_SETTINGS):
        rows = collect_sorted_by_id(find_near_duplicates(make_documents(spark, texts)))

    assert rows == compare_all_pairs(texts, 5)


def make_distant_variant(rng):
    """Replace 5% of a base text's words, keeping it similar to the base but not to other variants."""
    positions = rng.sample(range(1, 120, 2), 6)
    return " ".join(
        f"word{rng.random() if pos in positions else pos}" for pos in range(121)
    )


def test_large_duplicate_and_boilerplate_groups_avoid_quadratic_shuffle(spark):
    rng, group_size = random.Random(2), 1_500
    near_duplicates = [
        " ".join(apply_random_edits(words(1, 60), rng, 1)) for _ in range(group_size)
    ]
    boilerplate = [
        " ".join(words(2, 40) + words(100 + n, 20)) for n in range(group_size)
    ]
    distant_variants = [make_distant_variant(rng) for _ in range(group_size)]
    docs = make_documents(
        spark,
        [generate_text(3)] * group_size
        + near_duplicates
        + boilerplate
        + distant_variants,
    )
    retained_counts = []

    def count_retained():
        retained_counts.append(
            find_near_duplicates(docs, shingle_words=2).where("kept").count()
        )

    shuffled_row_counts = shuffled_rows_per_task(spark, count_retained)

    assert retained_counts == [
        2
        + group_size
        + sum(row["kept"] for row in compare_all_pairs(distant_variants, 2))
    ]
    assert sum(shuffled_row_counts) < group_size * (group_size - 1) / 2


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A b"),
        (None, "a  b"),
        (5, "c"),
        (None, "d"),
        (8, None),
    ]

    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", *rows)
    )

    assert collect_sorted_rows(deduplicated_df) == [
        (None, "d"),
        (5, "a b"),
        (5, "c"),
        (8, None),
    ]


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(1)
    multipliers = permutation_multipliers(32)
    signature_matches = []
    for _ in range(4_000):
        union = rng.integers(0, 2**63, 10).astype(np.uint64)
        signature_matches.append(
            compute_signature(union[:8], multipliers)
            == compute_signature(union[2:], multipliers)
        )
    jaccard_estimates = np.mean(signature_matches, axis=(1, 2))

    assert jaccard_estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert jaccard_estimates.var() < 0.6 * 0.4 / 64
