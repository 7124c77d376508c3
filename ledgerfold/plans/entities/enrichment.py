"""Backfill the cleansing and registry columns that a refresh leaves null."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    initcap,
    inline,
    isnotnull,
    isnull,
    lit,
    ltrim,
    struct,
    trim,
    upper,
    when,
)

from ledgerfold.functions.periods import date_literal, today
from ledgerfold.functions.predicates import known_merchant_number
from ledgerfold.functions.text import (
    clean_company_name,
    company_words,
    initials,
    null_if_empty,
    squeeze_white_space,
    words,
)
from ledgerfold.operators.merge import update_matched
from ledgerfold.operators.registry import extract_match_features, suggest_numbers
from ledgerfold.operators.skew import salted_join
from ledgerfold.plans.defaults import merchant_target
from ledgerfold.schemas import COUNTRY, MERCHANT_NAME, PARTY_ID, SCORE
from ledgerfold.workspace import materialize, run_concurrently

_REGISTRIES = ("spgid", "duns_number")


def fill_cleansed_columns(merchants: DataFrame, run_date: date) -> DataFrame:
    """Fill null cleansed name and location columns from the raw values."""

    def fill_nulls(df: DataFrame, **defaults: Column) -> DataFrame:
        return df.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )

    with_clean_name = fill_nulls(
        merchants, merchant_party_name_clean=initcap(clean_company_name(MERCHANT_NAME))
    )
    return fill_nulls(
        with_clean_name,
        party_name_array=words("merchant_party_name_clean"),
        merchant_party_abbriviation=initials(words("merchant_party_name_clean")),
        fnstrip_party_name_clean=get(company_words("merchant_party_name_clean"), 0),
        finstrp_raw_name=col(MERCHANT_NAME),
        merchant_city_nm_clean=initcap(squeeze_white_space("merchant_city_nm")),
        merchant_state_nm_clean=upper(squeeze_white_space("merchant_state_nm")),
        merchant_country_cde_clean=upper(squeeze_white_space(COUNTRY)),
        merchant_nbr_clean=null_if_empty(ltrim(trim("merchant_nbr"), lit("0"))),
        party_cleansing_process_date=date_literal(run_date),
        party_cleansing_source=lit("RULES"),
    )


def impute_from_peers(
    merchants: DataFrame, peer_keys: Mapping[str, Column]
) -> DataFrame:
    """Impute missing string values with the mode of each party's peer group.

    ``peer_keys`` maps each column to its grouping key. Each imputed column is a struct of the mode
    (``value``) and its relative frequency (``confidence``). All columns are computed in one pass.
    """
    field_structs = [
        struct(lit(name).alias("field"), key.alias("peers"), col(name).alias("value"))
        for name, key in peer_keys.items()
    ]
    unpivoted = merchants.select(PARTY_ID, inline(array(*field_structs))).where(
        isnotnull("peers")
    )
    confidence = (F.max("count") / F.sum("count")).alias("confidence")
    modes = (
        unpivoted.where(isnotnull("value"))
        .groupBy("field", "peers", "value")
        .count()
        .groupBy("field", "peers")
        .agg(F.max(struct("count", "value"))["value"].alias("value"), confidence)
    )
    missing = unpivoted.where(isnull("value")).drop("value")
    imputed = struct("value", "confidence")
    return (
        salted_join(missing, modes, ["field", "peers"], PARTY_ID)
        .groupBy(PARTY_ID)
        .agg(
            *(
                F.max(when(col("field") == name, imputed)).alias(name)
                for name in peer_keys
            )
        )
    )


def _match_columns(
    column: str,
    number: Column,
    confidence: Column,
    match_source: Column,
    run_date: date,
) -> list[Column]:
    """Build a registry ``column`` and its five match columns, all null when ``number`` is null."""
    prefix = column.removesuffix("_number")
    values = {
        column: number,
        f"{prefix}_match_validation_code": lit("SUGGESTED"),
        f"{prefix}_match_validation_date": date_literal(run_date),
        f"{prefix}_match_validation_id": lit(f"FILL-{run_date}"),
        f"{prefix}_match_resolution_source": match_source,
        f"{prefix}_match_confidence_score": (confidence * 100).cast(SCORE),
    }
    return [
        when(number.isNotNull(), value).alias(name) for name, value in values.items()
    ]


def _suggest_from_peers(merchants: DataFrame, run_date: date) -> DataFrame:
    """Impute acquirer details by acquirer ID and addresses by merchant number."""
    acquirer_id = null_if_empty("acquirer_member_id")
    duns_column = "merchant_acquirer_duns_number"
    peer_keys = {
        "merchant_acquirer_abbriviation": acquirer_id,
        "merchant_address_clean": known_merchant_number(),
    }
    match = col(duns_column)
    return impute_from_peers(merchants, {**peer_keys, duns_column: acquirer_id}).select(
        PARTY_ID,
        *(col(name)["value"].alias(name) for name in peer_keys),
        *_match_columns(
            duns_column, match["value"], match["confidence"], lit("ACQUIRER"), run_date
        ),
    )


def _suggest_from_company(clues: DataFrame, column: str, run_date: date) -> DataFrame:
    """Suggest values for a registry's columns from parties matched to the same company."""
    matches = suggest_numbers(clues.withColumnRenamed(column, "number"))
    match_fields = map(col, ("number", "confidence", "clue"))
    return matches.select(PARTY_ID, *_match_columns(column, *match_fields, run_date))


def build_enrichment_suggestions(
    merchants: DataFrame, run_date: date
) -> list[DataFrame]:
    """Infer missing values from related parties and return DataFrames of target columns."""
    features = materialize(extract_match_features(merchants, *_REGISTRIES))
    tasks = [
        partial(_suggest_from_company, features, column, run_date)
        for column in _REGISTRIES
    ]
    return [
        *run_concurrently(merchants.sparkSession, *tasks),
        _suggest_from_peers(merchants, run_date),
    ]


def merchant_enrichment_fill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Backfill null enrichment columns in the target without overwriting existing values.

    Names and locations are cleansed by rule. Addresses come from parties with the same merchant
    number, and acquirer details from parties with the same acquirer. Registry numbers come from
    parties matched to the same company, and are marked ``SUGGESTED`` with a confidence score.
    """
    target = merchant_target(spark, data_dir, output_dir)
    current_version = target.version().number
    merchants = target.read(current_version)
    run_date = run_date or today()
    for updates in build_enrichment_suggestions(merchants, run_date):
        merchants = update_matched(
            merchants, updates, [PARTY_ID], fill=updates.columns[1:]
        )
    target.overwrite(fill_cleansed_columns(merchants, run_date), after=current_version)
    return target.read()
