"""Link parties through similar names and shared identifiers.

To avoid self-joining parties on shared identifiers, the graph uses the identifiers as nodes. Each
party adds at most two edges between its own identifiers, so the graph grows linearly with the
number of parties, even when many share a value.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
)

from ledgerfold.functions.predicates import known_merchant_number
from ledgerfold.functions.text import null_if_empty
from ledgerfold.operators.graph import connected_components, nearest_origins
from ledgerfold.operators.similarity import find_similar_pairs
from ledgerfold.operators.skew import salted_join
from ledgerfold.schemas import COUNTRY, MERCHANT_NAME, PARTY_ID
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize


def similar_party_pairs(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Pair parties with names within ``max_edits`` edits, blocking on country and postal code."""
    block_keys = [COUNTRY, "merchant_postal_cde"]
    name = translate(
        trim(MERCHANT_NAME), string.ascii_lowercase, string.ascii_uppercase
    )
    parties = (
        read_table(spark, data_dir, "card_merchants")
        .dropna(subset=block_keys)
        .where(trim(MERCHANT_NAME) != "")
        .select(
            col(PARTY_ID).alias("id"),
            struct(*block_keys).alias("block"),
            name.alias("name"),
        )
    )
    return find_similar_pairs(parties, max_edits).toDF(
        "party_id_a", "party_id_b", "edit_distance"
    )


def merchant_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parties that are transitively linked by merchant, phone or registry numbers.

    Each cluster's ``entity_id`` is its smallest ``party_id``.
    """
    parties = read_table(spark, data_dir, "card_merchants").select(
        PARTY_ID,
        "total_usd_amount",
        _identifiers(["phone_number", "duns_number"]).alias("nodes"),
    )
    components = connected_components(_build_edges(parties))
    with_first_node = parties.withColumn("node", get("nodes", 0))
    # Isolated identifiers and parties with no identifiers each form their own component.
    component = coalesce("component", "node", concat(lit("party "), PARTY_ID))
    members = materialize(
        salted_join(with_first_node, components, ["node"], PARTY_ID, "left").select(
            PARTY_ID, "total_usd_amount", component.alias("component")
        )
    )
    entities = members.groupBy("component").agg(
        F.min(PARTY_ID).alias("entity_id"),
        count("*").alias("entity_size"),
        F.sum("total_usd_amount").alias("entity_usd_amount"),
    )
    return salted_join(members, entities, ["component"], PARTY_ID).select(
        PARTY_ID, "entity_id", "entity_size", "entity_usd_amount"
    )


def registry_number_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each party the registry number of the nearest linked party that has one.

    ``hops`` is the path length through shared merchant or phone numbers. Ties are broken by the
    smallest registry number, then the smallest source ``party_id``.
    """
    parties = read_table(spark, data_dir, "card_merchants").select(
        PARTY_ID,
        null_if_empty("duns_number").alias("duns_number"),
        _identifiers(["phone_number"]).alias("nodes"),
    )
    sources = parties.where(isnotnull("duns_number")).withColumn(
        "origin", struct("duns_number", col(PARTY_ID).alias("source_party_id"))
    )
    unmatched = parties.where(isnull("duns_number"))
    nearest = nearest_origins(
        _build_edges(unmatched),
        sources.select(explode("nodes").alias("node"), "origin"),
    )
    unmatched_nodes = unmatched.select(PARTY_ID, explode_outer("nodes").alias("node"))
    candidate = when(isnotnull("origin"), struct("distance", "origin"))
    propagated = (
        salted_join(unmatched_nodes, nearest, ["node"], PARTY_ID, "left")
        .groupBy(PARTY_ID)
        .agg(F.min(candidate).alias("best"))
        .selectExpr(PARTY_ID, "best.origin.*", "best.distance + 1 AS hops")
    )
    return sources.selectExpr(PARTY_ID, "origin.*", "0 AS hops").unionByName(propagated)


def _identifiers(extra_columns: Sequence[str]) -> Column:
    """Build an array of a party's merchant number and other identifiers, prefixed by type."""
    values = [known_merchant_number(), *map(null_if_empty, extra_columns)]
    prefixed = (concat(lit(f"{index} "), value) for index, value in enumerate(values))
    return array_compact(array(*prefixed))


def _build_edges(parties: DataFrame) -> DataFrame:
    """Build edges from each party's first identifier to its remaining identifiers."""
    return parties.selectExpr("get(nodes, 0) AS a", "explode(nodes) AS b").where(
        "a != b"
    )
