"""A naive Bayes classifier stored as DataFrames, so the vocabulary need not fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    exp,
    lit,
    log,
    log1p,
    sort_array,
    struct,
)

from ledgerfold.operators.skew import salted_join
from ledgerfold.workspace import materialize

# Weights are summed as decimals, so predictions don't depend on row order.
_DECIMAL_TYPE = "decimal(24,9)"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model.

    ``priors`` holds the ``prior`` probability of each ``label``. ``weights`` holds the ``weight``
    that a ``feature`` adds to the log odds of a ``label``. Features are smoothed towards the
    priors, so pairs unseen in training have weight 0 and only observed pairs are stored.
    """

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> NaiveBayes:
        """Fit on rows of ``id``, ``label`` and ``feature``, one per feature of an example."""
        label_counts = materialize(
            examples.groupBy("label").agg(count_distinct("id").alias("size"))
        )
        total_examples = label_counts.agg(F.sum("size")).scalar()
        priors = label_counts.select(
            "label", (col("size") / total_examples).alias("prior")
        )
        weight = log1p(col("count") / (smoothing * col("prior"))).cast(_DECIMAL_TYPE)
        pair_counts = examples.groupBy("feature", "label").count().join(priors, "label")
        return cls(
            priors,
            pair_counts.select("feature", "label", "prior", weight.alias("weight")),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict each id's ``label`` and ``confidence`` from rows of ``id`` and ``feature``.

        An id with no known features falls back to the majority label. A model fitted on no data
        predicts no label.
        """
        majority_class = self.priors.agg(F.max(struct("prior", "label"))).scalar()
        fallback = (
            features.select("id").distinct().withColumn("commonest", majority_class)
        )
        evidence = salted_join(features, self.weights, ["feature"], "id").unionByName(
            fallback.select("id", "commonest.*"), allowMissingColumns=True
        )
        log_odds = log("prior") + coalesce(F.sum("weight"), lit(0))
        candidates = evidence.groupBy("id", "label", "prior").agg(
            log_odds.alias("log_odds")
        )

        # Labels with no matching features contribute only their priors to the normalization.
        scored = candidates.groupBy("id").agg(
            sort_array(collect_list(struct("log_odds", "label", "prior"))).alias(
                "labels"
            )
        )
        best = element_at("labels", -1)
        relative_odds = aggregate(
            "labels",
            exp(-best["log_odds"]),
            lambda acc, candidate: acc
            + exp(candidate["log_odds"] - best["log_odds"])
            - candidate["prior"] * exp(-best["log_odds"]),
        )
        confidence = F.round(1 / relative_odds, 6)
        return scored.select(
            "id", best["label"].alias("label"), confidence.alias("confidence")
        )
