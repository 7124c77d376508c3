"""Predict categories for new or uncategorised merchants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    try_divide,
)

from ledgerfold.functions.periods import date_literal
from ledgerfold.functions.predicates import is_valid, known_merchant_number
from ledgerfold.functions.text import words
from ledgerfold.operators.frames import union_by_name
from ledgerfold.operators.merge import first_per_key
from ledgerfold.operators.naive_bayes import NaiveBayes
from ledgerfold.operators.skew import salted_join
from ledgerfold.schemas import (
    CATEGORY,
    LOAD_DATE,
    MERCHANT_NAME,
    MERCHANT_NUMBER,
    USD_AMOUNT,
)
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, run_concurrently


def sic_code_prediction(
    spark: SparkSession, data_dir: str, *, train_until: date = date(2026, 10, 1)
) -> DataFrame:
    """Train on valid rows loaded before ``train_until`` and predict SIC codes for unseen names.

    ``actual_sic`` is the most frequent category in each name's valid rows, and is held out from
    the model.
    """
    is_before_cutoff = (col(LOAD_DATE) < date_literal(train_until)).alias("was_loaded")
    merchant_stats = materialize(
        read_table(spark, data_dir, "card_trans")
        .groupBy(MERCHANT_NAME, MERCHANT_NUMBER, CATEGORY, is_before_cutoff)
        .agg(
            count("*").alias("row_count"),
            count(USD_AMOUNT).alias("amounts"),
            F.sum(F.abs(USD_AMOUNT)).alias("turnover"),
        )
    )
    training = merchant_stats.where(is_valid() & col("was_loaded"))
    named = merchant_stats.where(isnotnull(MERCHANT_NAME))
    training_names = training.select(MERCHANT_NAME).distinct()
    unseen = materialize(
        salted_join(
            named, training_names, [MERCHANT_NAME], MERCHANT_NUMBER, "left_anti"
        )
    )
    train_features, test_features = run_concurrently(
        spark,
        lambda: materialize(
            _extract_features(training.withColumnRenamed(CATEGORY, "label"), "label")
        ),
        lambda: materialize(_extract_features(unseen)),
    )
    predictions = NaiveBayes.fit(train_features).predict(test_features)

    category_groups = unseen.where(is_valid()).groupBy(MERCHANT_NAME, CATEGORY)
    category_counts = category_groups.agg(F.sum("row_count").alias("row_count"))
    actual = first_per_key(
        category_counts, [MERCHANT_NAME], [desc("row_count"), asc(CATEGORY)]
    )
    return predictions.toDF(MERCHANT_NAME, "predicted_sic", "confidence").join(
        actual.select(MERCHANT_NAME, col(CATEGORY).alias("actual_sic")),
        MERCHANT_NAME,
        "left",
    )


def _extract_features(merchant_stats: DataFrame, *extra_keys: str) -> DataFrame:
    """Extract tokens, merchant numbers and a log2 mean-amount bucket for each name (``id``)."""
    keys = ["id", *extra_keys]
    merchant_stats = merchant_stats.withColumn("id", coalesce(MERCHANT_NAME, lit("")))
    amount_bucket = floor(log2(try_divide(F.sum("turnover"), F.sum("amounts"))))
    amount_feature = concat_ws(" ", lit("size of amount"), amount_bucket)
    buckets_by_name = merchant_stats.groupBy(*keys).agg(amount_feature.alias("size"))
    name_features = array_union(words("id"), array("size"))
    number_feature = concat(lit("merchant number "), known_merchant_number())
    return union_by_name(
        [
            buckets_by_name.select(*keys, explode(name_features).alias("feature")),
            merchant_stats.select(*keys, number_feature.alias("feature"))
            .dropna()
            .distinct(),
        ]
    )
