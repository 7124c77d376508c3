"""Filter documents by perplexity under a language model trained on trusted text.

Typical perplexity varies by language, so each language gets its own cutoff: a quantile of held-out
trusted documents. No fixed fraction is dropped or kept, so a clean corpus stays almost intact and
low-quality text is removed even when it is the majority.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    percentile,
    pmod,
    struct,
    xxhash64,
)

from ledgerfold.llm.corpus import (
    broadcast_if_small,
    doc_id,
    skew_aware_join,
    picked,
    row_key,
    rows_not_in,
    stored,
    texts_by_id,
)
from ledgerfold.llm.kneser_ney import ORDER, log_perplexities, train_language_model

# Number of bins per unit of log perplexity. With binning, an exact quantile over all documents
# needs only a count per bin, which fits in each task's memory.
_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and perplexity cutoffs.

    One in ``held_out_one_in`` trusted documents is held out from training. A language's cutoff is a
    weighted average of its held-out ``trusted_quantile`` and an estimate pooled over all languages.
    The weights are its held-out document count and ``pooled_weight``, respectively.

    A language with no held-out documents uses the highest cutoff of the other languages or, if
    higher, the ``corpus_quantile`` of its distinct texts, so that it is not dropped entirely.
    """

    order: int = ORDER
    held_out_one_in: int = 5
    pooled_weight: int = 200
    trusted_quantile: float = 0.995
    corpus_quantile: float = 0.5


DEFAULT_SETTINGS = QualitySettings()


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``perplexity``, language ``cutoff`` and ``kept``.

    ``docs`` must also have a ``lang`` column; null is treated as its own language. ``trusted``
    lists the ``doc_id`` of high-quality documents; null, duplicate and unknown ids are ignored.

    The cutoff is inclusive. A null or blank text has no perplexity and is not kept. If no trusted
    document is held out, there is no cutoff and every text with at least one word is kept. Texts
    are never truncated, and duplicate rows get the same result.
    Empty input returns no rows, and other columns are ignored.
    """
    return _classify_rows(docs, trusted, settings).select(
        "key.doc_id",
        "language.lang",
        exp("log_perplexity").alias("perplexity"),
        exp(col("cutoff") / _BINS_PER_UNIT).alias("cutoff"),
        "kept",
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_quality`` marks as ``kept``."""
    rejected_keys = (
        _classify_rows(docs, trusted, settings).where("NOT kept").select("key")
    )
    return rows_not_in(docs, stored(rejected_keys))


def _classify_rows(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    is_held_out = pmod(xxhash64("doc_id"), lit(settings.held_out_one_in)) == 0
    ids = stored(trusted.select(doc_id()).dropna().distinct())
    training_texts = picked(
        texts_by_id(docs), ids.where(~is_held_out), "doc_id", "left_semi"
    )
    model = train_language_model(training_texts, settings.order)

    held_out = broadcast_if_small(
        ids.where(is_held_out).withColumn("is_held_out", lit(True))
    )
    # Wrap the language in a struct to make the join key null-safe.
    rows = docs.select(
        doc_id(), row_key().alias("key"), struct("lang").alias("language")
    )
    scores = stored(
        rows.join(held_out, "doc_id", "left")
        .join(log_perplexities(docs, model), "key", "left")
        .withColumn("bin", ceil(col("log_perplexity") * _BINS_PER_UNIT))
    )
    cutoffs = _compute_cutoffs(scores.where(isnotnull("bin")), settings)
    is_kept = coalesce(col("bin") <= col("cutoff"), isnotnull("bin"))
    return skew_aware_join(scores, cutoffs, "language", "key", "left").withColumn(
        "kept", is_kept
    )


def _compute_cutoffs(scores: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute the ``cutoff`` for each ``language``: the highest bin that is kept."""
    cutoffs = stored(_trusted_cutoffs(scores.where("is_held_out"), settings))
    (max_cutoff,) = cutoffs.agg(F.max("cutoff")).first()
    if max_cutoff is None:
        return cutoffs
    fallback_cutoffs = _corpus_cutoffs(
        scores, cutoffs, max_cutoff, settings.corpus_quantile
    )
    return stored(cutoffs.unionByName(fallback_cutoffs))


def _trusted_cutoffs(held_out: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute the ``cutoff`` for each ``language`` that has ``held_out`` documents.

    The pooled estimate uses each document's margin above its language's median, so a rare,
    high-perplexity language is not held to the level of a common one. The margin is added to at
    least the global median, since a small sample may have low perplexity by chance.
    """
    quantile = settings.trusted_quantile
    median = floor(F.median("bin")).alias("median")
    lang_cutoff = _high_quantile(col("bin"), quantile).alias("own")
    lang_stats = stored(
        held_out.groupBy("language").agg(lang_cutoff, median, count("*").alias("count"))
    )
    margin = _high_quantile(col("bin") - col("median"), quantile).alias("margin")
    global_stats = (
        skew_aware_join(held_out, lang_stats, "language", "key")
        .agg(median, margin)
        .first()
    )
    pooled = greatest("median", lit(global_stats["median"])) + lit(
        global_stats["margin"]
    )
    lang_weight = col("count") / (col("count") + settings.pooled_weight)
    cutoff = ceil(pooled + lang_weight * (col("own") - pooled))
    return lang_stats.select("language", cutoff.alias("cutoff"))


def _corpus_cutoffs(
    scores: DataFrame, known_cutoffs: DataFrame, min_cutoff: int, quantile: float
) -> DataFrame:
    """Compute cutoffs from deduplicated texts for languages missing from ``known_cutoffs``."""
    unmatched_scores = skew_aware_join(
        scores, known_cutoffs, "language", "key", "left_anti"
    )
    distinct_texts = unmatched_scores.select(
        "language", "key.text_hash", "bin"
    ).distinct()
    cutoff = greatest(floor(percentile("bin", quantile)), lit(min_cutoff))
    return distinct_texts.groupBy("language").agg(cutoff.alias("cutoff"))


def _high_quantile(bins: Column, quantile: float) -> Column:
    """Estimate an upper ``quantile`` of ``bins`` for unseen documents from the same distribution.

    Small samples underestimate the tail: one new document in 21 exceeds the maximum of 20. The
    quantile is therefore also extrapolated from two inner quantiles, and the higher value is used.
    """
    median, p80, empirical = (percentile(bins, q) for q in (0.5, 0.8, quantile))
    z_ratio = NormalDist().inv_cdf(quantile) / NormalDist().inv_cdf(0.8)
    return ceil(greatest(empirical, median + z_ratio * (p80 - median)))
