"""Suggest registry numbers for parties by matching them to parties with a known number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from ledgerfold.functions.predicates import known_merchant_number
from ledgerfold.functions.text import company_words, null_if_empty
from ledgerfold.operators.merge import first_per_key
from ledgerfold.operators.skew import salted_join
from ledgerfold.schemas import CATEGORY, COUNTRY, MERCHANT_NAME, PARTY_ID
from ledgerfold.workspace import materialize


def extract_match_features(
    parties: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per party and match feature, with its type (``clue``) and ``value``.

    Features are values that outlets of the same company tend to share, derived only from the ten
    attributes. ``passthrough_cols`` are included in the output.
    """
    features = {
        "OUTLET": known_merchant_number(),
        "NAME": null_if_empty(array_join("company_words", " ")),
        "BRAND": concat(get("company_words", 0), lit("|"), CATEGORY),
        "PLACE": concat(COUNTRY, lit("|"), "merchant_postal_cde", lit("|"), CATEGORY),
    }
    exploded = explode(map_from_arrays(lit(list(features)), array(*features.values())))
    return (
        parties.withColumn("company_words", company_words(MERCHANT_NAME))
        .select(PARTY_ID, *passthrough_cols, exploded.alias("clue", "value"))
        .where(isnotnull("value"))
    )


def suggest_numbers(features: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Suggest a ``number`` for parties without one, with its ``confidence`` and top ``clue``.

    ``features`` is the materialized output of ``extract_match_features``, with a ``number`` for
    labelled parties. Each party is matched against one plurality vote per feature, avoiding
    pairwise comparison. The reliability of each feature type is also learned: it is the rate at
    which two labelled parties that share the feature have the same number.
    """
    labelled = features.where(isnotnull("number"))
    votes = materialize(
        labelled.groupBy("clue", "value", "number")
        .agg(count("*").alias("parties"))
        .groupBy("clue", "value")
        .agg(
            F.max(struct("parties", "number")).alias("winner"),
            F.sum("parties").alias("voters"),
            F.sum(expr("parties::DECIMAL(18, 0) * (parties - 1)")).alias(
                "agreeing_pairs"
            ),
        )
    )
    # Laplace smoothing (+1, +2) implies 0.5 for a feature type that no two labelled parties share.
    agreement = F.sum(expr("CAST(agreeing_pairs / (voters - 1) AS DECIMAL(28, 6))"))
    reliability = (
        votes.where("voters > 1")
        .groupBy("clue")
        .agg(((agreement + 1) / (F.sum("voters") + 2)).cast("double").alias("trust"))
    )
    support = expr("coalesce(trust, 0.5) * winner.parties / voters").alias("support")
    # Safe to broadcast: there is only one row per feature type.
    weighted_votes = votes.join(broadcast(reliability), "clue", "left").select(
        "clue", "value", "winner.number", support
    )

    unlabelled = features.where(isnull("number")).select(PARTY_ID, "clue", "value")
    error_probability = aggregate(
        "clues", lit(1.0), lambda acc, x: acc * (1 - x["support"])
    )
    candidates = (
        salted_join(unlabelled, weighted_votes, ["clue", "value"], PARTY_ID)
        .groupBy(PARTY_ID, "number")
        .agg(
            sort_array(collect_list(struct("support", "clue")), asc=False).alias(
                "clues"
            )
        )
        .select(
            PARTY_ID,
            "number",
            F.round(1 - error_probability, 6).alias("confidence"),
            get("clues", 0)["clue"].alias("clue"),
        )
        .where(col("confidence") >= min_confidence)
    )
    return first_per_key(candidates, [PARTY_ID], [desc("confidence"), asc("number")])
