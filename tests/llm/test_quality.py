"""Test the language model against a reference model, and the classifier on held-out labels."""

import itertools
import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from ledgerfold.llm.corpus import ROW_KEY_TYPE
from ledgerfold.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    log_perplexities,
    modified_discounts,
    train_language_model,
)
from ledgerfold.llm.quality import QualitySettings, _compute_cutoffs, classify_quality
from ledgerfold.llm.queries import trusted_ids
from ledgerfold.llm.vocabulary import END
from ledgerfold.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import make_df


class ReferenceKneserNeyModel:
    """Recursive, dict-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, sentences, order, vocab_size):
        self.order, self.outcomes = order, vocab_size
        counts = Counter(
            tuple(tokens[max(end - order, 0) : end])
            for tokens in sentences
            for end in range(2, len(tokens) + 1)
        )
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        self.following = defaultdict(dict)
        for ngram, count in counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        self.discounts = [
            (
                0,
                *modified_discounts(
                    Counter(c for ngram, c in counts.items() if len(ngram) == n)
                ),
            )
            for n in range(1, order + 1)
        ]

    def probability(self, context, token):
        backoff_prob = (
            self.probability(context[1:], token) if context else 1 / self.outcomes
        )
        counts = self.following.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        count = counts.get(token, 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def log_probabilities(self, tokens):
        for i in range(1, len(tokens)):
            context = tuple(tokens[max(i - self.order + 1, 0) : i])
            yield math.log(self.probability(context, tokens[i]))


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_join_matches_reference_perplexities(spark, order):
    train_texts = [*(generate_text(n) for n in range(60)), "short", None]
    texts = [
        train_texts[0],
        *(generate_text(n) for n in range(100, 110)),
        "SHOUT!! " * 3,
        *EDGE_CASE_TEXTS[:9],
    ]

    model = train_language_model(
        make_documents(spark, train_texts), order, ngrams_per_shard=500
    )
    scores = log_perplexities(
        make_documents(spark, texts), model, text_bytes_per_task=100
    )

    def tokenize(text):
        return model.vocabulary.ngrams(pa.array([text or ""]), 1)[1].tolist()

    token_ids = range(END, len(model.vocabulary))
    reference = ReferenceKneserNeyModel(
        map(tokenize, train_texts), order, len(token_ids)
    )
    log_shares = model.vocabulary.log_word_shares()
    expected = {
        doc_id: -(
            log_shares[tokens[1:]] + list(reference.log_probabilities(tokens))
        ).mean()
        for doc_id, tokens in enumerate(map(tokenize, texts))
        if tokens
    }
    context = tuple(tokenize(train_texts[0])[3 : 2 + order])
    assert sum(
        reference.probability(context, token) for token in token_ids
    ) == pytest.approx(1)
    actual = {key.doc_id: score for key, score in scores.collect()}
    assert actual == pytest.approx(expected, abs=1e-5)


def test_repeated_words_get_distinct_token_ids(spark):
    # Synthetic words with the same shape, too many for 16-bit IDs, all sharing one hot context.
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=5)]
    texts = [
        " the ".join(words[start : start + 100]) for start in range(0, 70_100, 100)
    ]

    model = train_language_model(make_documents(spark, texts[:-1] * 2))
    scores = log_perplexities(make_documents(spark, texts), model).collect()

    *trusted_scores, unseen_score = (score for _, score in sorted(scores))
    assert max(trusted_scores) + 1 < unseen_score
    token_ids = model.vocabulary.ngrams(pa.array([" ".join(words[:70_000])]), 1)[1]
    assert len(set(token_ids[1:-1])) == 70_000


def test_discounts_are_estimated_from_counts_of_counts():
    assert modified_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert modified_discounts({1: 100, 2: 50}) == FALLBACK_DISCOUNTS
    assert modified_discounts({1: 100, 2: 1, 3: 30, 4: 15}) == FALLBACK_DISCOUNTS


def test_classifier_predicts_held_out_labels(spark, sample_dir):
    trusted = trusted_ids(spark, sample_dir).where("doc_id % 2 = 0")

    classified = classify_quality(read_table(spark, sample_dir, "documents"), trusted)

    held_out = classified.join(
        read_table(spark, sample_dir, "labels").where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.95
    assert keep_rates[0] <= 0.1


def test_cutoffs_use_per_language_quantiles(spark):
    rows = [(n, generate_text(n), "en") for n in range(100)]
    rows += [(n, f"la le {n % 7} li lo " * 10, "xx") for n in range(100, 200)]
    rows += [
        (n, generate_text(n).upper() + "!" * (n % 5), None) for n in range(200, 210)
    ]
    rows += [
        (300, generate_text(0), "xx"),
        (301, generate_text(0), "en"),
        (302, " ", "en"),
    ]
    docs = make_df(spark, "doc_id long, text string, lang string", *rows)
    trusted = make_df(
        spark, "doc_id long", *((n,) for n in [*range(200), 0, None, 999])
    )

    classified = collect_sorted_by_id(
        classify_quality(docs, trusted, QualitySettings(pooled_weight=5))
    )

    cutoffs = {row["lang"]: row["cutoff"] for row in classified}
    assert cutoffs["xx"] < cutoffs["en"] < cutoffs[None]
    assert sum(row["kept"] for row in classified[:200]) >= 190
    assert sum(row["kept"] for row in classified[200:210]) == 5
    assert [row["kept"] for row in classified[210:]] == [False, True, False]


def test_drops_junk_even_when_it_dominates_a_language(spark):
    # Synthetic junk. Its "es" duplicates alone are a third of all rows; "xx" has no trusted text.
    junk = generate_text(999).upper().replace(" ", "!! ")
    rows = [(n, generate_text(n), "en" if n < 100 else "es") for n in range(150)]
    rows += [(n, generate_text(n), "xx") for n in range(150, 170)]
    rows += [(n, junk, "xx" if n < 200 else "es") for n in range(170, 300)]
    docs = make_df(spark, "doc_id long, text string, lang string", *rows)

    classified = collect_sorted_by_id(
        classify_quality(docs, docs.where("doc_id < 150"))
    )

    assert sum(row["kept"] for row in classified[:170]) >= 162
    assert not any(row["kept"] for row in classified[170:])


def test_cutoffs_are_consistent_across_held_out_sample_sizes(spark):
    languages = {
        "a": (199, 5000),
        "b": (200, 5000),
        "common": (900, 7000),
        "rare": (9, 9000),
    }
    rows = [
        ((lang,), (n, n), base_bin + n % 10 * 10, True)
        for lang, (doc_count, base_bin) in languages.items()
        for n in range(doc_count)
    ]
    columns = f"language struct<lang: string>, key {ROW_KEY_TYPE}, bin long"
    scores = spark.createDataFrame(rows, f"{columns}, is_held_out boolean")

    cutoffs = {
        key.lang: cutoff
        for key, cutoff in _compute_cutoffs(scores, QualitySettings()).collect()
    }

    assert cutoffs["a"] == pytest.approx(cutoffs["b"], abs=20)
    assert cutoffs["b"] < cutoffs["common"] < 9080 <= cutoffs["rare"]


def test_empty_trusted_set_keeps_all_documents_with_words(spark):
    classified = classify_quality(
        make_documents(spark, ["a b", "", "#$%"]), make_df(spark, "doc_id long")
    )

    assert [
        (row["cutoff"], row["kept"]) for row in collect_sorted_by_id(classified)
    ] == [
        (None, True),
        (None, False),
        (None, True),
    ]
