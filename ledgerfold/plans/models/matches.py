"""Predict registry numbers for parties without a validated match."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from ledgerfold.functions.periods import date_literal
from ledgerfold.operators.registry import extract_match_features, suggest_numbers
from ledgerfold.schemas import PARTY_ID
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize


def registry_match_model(
    spark: SparkSession, data_dir: str, *, train_until: date = date(2026, 9, 1)
) -> DataFrame:
    """Train on matches validated before ``train_until`` and predict other parties' DUNS numbers.

    The prediction is null unless the match is estimated to be more likely correct than not.
    """
    was_validated = col("duns_match_validation_date") < date_literal(train_until)
    merchants = read_table(spark, data_dir, "card_merchants").withColumn(
        "number", when(was_validated, col("duns_number"))
    )
    predictions = suggest_numbers(
        materialize(extract_match_features(merchants, "number"))
    )
    return (
        merchants.where(isnull("number"))
        .select(PARTY_ID, col("duns_number").alias("actual_duns_number"))
        .join(
            predictions.withColumnRenamed("number", "predicted_duns_number"),
            PARTY_ID,
            "left",
        )
        .drop("clue")
    )
