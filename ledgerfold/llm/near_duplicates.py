"""Cluster near-duplicate documents by word shingle similarity and keep one per cluster.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Bucket similar nodes using locality-sensitive hashing (LSH) on banded min-max signatures.
3. Compare each node's full shingle set with the most central node in each of its buckets. This is
   one comparison per member, regardless of bucket size. Verified edges form connected components.
4. Skip buckets that lie within a single component. Run an exact similarity join on the nodes of all
   other buckets to find cross-component edges, so no bucket is capped and no edge is lost.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from ledgerfold.llm.corpus import (
    ROW_KEY_TYPE,
    picked,
    rows_in,
    rows_not_in,
    stored,
    texts_by_key,
)
from ledgerfold.llm.minmax_hash import (
    PARITY_WORDS,
    bands_for,
    shingle_blocks,
    sketch_blocks,
)
from ledgerfold.operators.graph import connected_components
from ledgerfold.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_join_with_hot_keys,
    salted_join,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Probability that two texts exactly at the similarity threshold share no bucket. It drops quickly
# above the threshold.
MISS_PROBABILITY = 1e-6

# Pairs carry full shingle sets, so each node's pairs are split into small chunks.
_PAIRS_PER_CHUNK = 2_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split into words on ASCII whitespace, with only A to Z lowercased. Two documents share
    an edge if the Jaccard similarity of their shingles is at least ``similarity``. Each connected
    component is identified by its smallest ``doc_id``, which is the document kept.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have no
    shingles and match nothing. Long texts are not truncated. Duplicate rows get the same result,
    and a null ``doc_id`` identifies a component only if it has no non-null id.
    Empty input returns no rows, and other columns are ignored.
    """
    doc_id = col("key.doc_id")
    component_id = col("first_key.doc_id")
    return _assign_components(docs, shingle_words, similarity, miss_probability).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, even if its smallest ``doc_id`` repeats."""
    assignments = _assign_components(docs, shingle_words, similarity, miss_probability)
    duplicate_keys = stored(
        assignments.groupBy("key", "first_key")
        .count()
        .where("key != first_key OR count > 1")
    )
    canonical_copies = rows_in(docs, duplicate_keys.where("key = first_key"))
    return rows_not_in(docs, duplicate_keys).union(
        canonical_copies.dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, similarity: float, miss_probability: float
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's canonical ``first_key``."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "A shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    texts = texts_by_key(docs)
    sketches = stored(
        texts.mapInArrow(
            partial(
                sketch_blocks, shingle_words, bands_for(similarity, miss_probability)
            ),
            f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, buckets array<long>",
        )
    )
    row_count = count("*").alias("count")
    nodes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(_first_key().alias("key"), first("buckets").alias("buckets"), row_count)
        .withColumn("node", monotonically_increasing_id())
    )
    members, hot_buckets = _shared_buckets(nodes)
    candidate_nodes = nodes.select("key", "node").join(members, "node", "left_semi")
    shingle_sets = stored(
        picked(texts, candidate_nodes, "key", at_most=nodes.count())
        .mapInArrow(
            partial(shingle_blocks, shingle_words),
            "node long, shingles array<long>, parity array<long>",
        )
        .dropDuplicates(["node"])
    )
    components = _find_components(
        members, hot_buckets, shingle_sets, Fraction(str(similarity))
    )

    canonical_keys = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(_first_key().alias("first"))
    )
    canonical_by_node = salted_join(components, canonical_keys, ["component"], "node")
    canonical_by_digest = nodes.join(canonical_by_node, "node", "left").selectExpr(
        "digest", "nvl(first, key) AS first"
    )
    return salted_join_with_hot_keys(
        sketches,
        canonical_by_digest,
        find_hot_keys_from_counts(nodes, ["digest"]),
        "key",
        "left",
    ).selectExpr("key", "n_shingles", "nvl(first, key) AS first_key")


def _first_key() -> Column:
    return min_by("key", struct(isnull("key.doc_id"), "key"))


def _shared_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (``node``, ``bucket``) rows of buckets with multiple nodes, and the hot buckets.

    A node's ``centrality`` is the total size of its shared buckets. It is highest for the original
    text from which the others were derived.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = stored(members.groupBy("bucket").count().where("count > 1"))
    hot_buckets = find_hot_keys_from_counts(bucket_sizes, ["bucket"])
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    shared_members = salted_join_with_hot_keys(
        members, bucket_sizes, hot_buckets, "node"
    ).select("node", "bucket", centrality)
    return stored(shared_members), hot_buckets


def _find_components(
    members: DataFrame,
    hot_buckets: DataFrame,
    shingle_sets: DataFrame,
    similarity: Fraction,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    most_central = max_by("node", struct("centrality", "node")).alias("centre")
    centres = members.groupBy("bucket").agg(most_central)
    members_with_centre = salted_join_with_hot_keys(
        members, centres, hot_buckets, "node"
    )
    pairs = members_with_centre.selectExpr("node AS a", "centre AS b").where("a != b")
    components = stored(
        connected_components(_verify_pairs(pairs, shingle_sets, similarity))
    )

    assignments = members.join(components, "node", "left").selectExpr(
        "node", "bucket", "nvl(component, node) AS component"
    )
    cross_component_buckets = _cross_component_values(assignments, "bucket")
    unresolved = salted_join_with_hot_keys(
        assignments, cross_component_buckets, hot_buckets, "node", "left_semi"
    )
    unresolved = stored(
        shingle_sets.join(unresolved.select("node", "component").distinct(), "node")
    )
    if unresolved.isEmpty():
        return components
    cross_component_edges = _verify_pairs(
        _cross_component_candidates(unresolved, similarity), shingle_sets, similarity
    )
    return stored(connected_components(cross_component_edges.union(components)))


def _cross_component_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in multiple components, with their ``count``."""
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    value_counts = df.groupBy(column).agg(count("*").alias("count"), is_shared)
    return value_counts.where("is_shared").drop("is_shared")


def _cross_component_candidates(
    shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return a superset of the cross-component pairs that meet the similarity threshold.

    Applies the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). Two sets join on their rarest shared shingle, and each must have
    enough shingles ``remaining`` from that position, so texts that share only boilerplate are never
    paired. Edited copies are, but the parity bitmaps prune most of those below the threshold within
    the join. Each node probes other components first and their individual nodes second, which also
    avoids pairing members of the same component.
    """
    postings = shingle_sets.select(
        "node",
        "component",
        _shingle_count("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = stored(_cross_component_values(postings, "shingle"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    remaining = col("remaining")
    size = col("size")
    prefixes = stored(
        salted_join_with_hot_keys(
            postings,
            frequencies,
            find_hot_keys_from_counts(frequencies, ["shingle"]),
            "node",
        )
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .where(remaining * similarity.denominator >= size * similarity.numerator)
        .join(shingle_sets.select("node", "parity"), "node")
    )
    parity_words = [col("parity")[i] for i in range(PARITY_WORDS)]
    component_bounds = prefixes.groupBy("shingle", "component").agg(
        F.max("remaining").alias("remaining"),
        F.min("size").alias("size"),
        array(*map(bit_and, parity_words)).alias("set_in_all"),
        array(*map(bit_or, parity_words)).alias("set_in_any"),
    )
    # The smaller set in a pair is the probe (``asker``), so it needs at least the overlap required
    # for two sets of its own size.
    probes = prefixes.where(
        _meets_jaccard_threshold(remaining, 2 * size, similarity)
    ).select(
        "shingle",
        struct("node", "component", "remaining", "size", "parity").alias("asker"),
    )

    def may_meet_threshold(and_bitmap_col: str, or_bitmap_col: str) -> Column:
        total_size = col("asker.size") + greatest("asker.size", size)
        min_distance = _differing_bits(
            col("asker.parity"), col(and_bitmap_col), col(or_bitmap_col)
        )
        max_overlap = least(
            "asker.remaining", remaining, shiftright(total_size - min_distance, 1)
        )
        return _meets_jaccard_threshold(max_overlap, total_size, similarity)

    hot_shingles = find_hot_keys(prefixes, ["shingle"], _PAIRS_PER_CHUNK)
    candidate_components = (
        salted_join_with_hot_keys(probes, component_bounds, hot_shingles, "asker.node")
        .where(
            expr("asker.component != component")
            & may_meet_threshold("set_in_all", "set_in_any")
        )
        .selectExpr("shingle", "component AS asked", "asker")
    )
    return (
        salted_join_with_hot_keys(prefixes, candidate_components, hot_shingles, "node")
        .where("component = asked AND (asker.size, asker.node) < (size, node)")
        .where(may_meet_threshold("parity", "parity"))
        .selectExpr("asker.node AS a", "node AS b")
    )


def _differing_bits(bitmap: Column, and_bitmap: Column, or_bitmap: Column) -> Column:
    """Count the bits where ``bitmap`` differs from every bitmap in a group, given their AND/OR."""

    def count_differing_bits(index: int) -> Column:
        nearest = (
            bitmap[index].bitwiseAND(or_bitmap[index]).bitwiseOR(and_bitmap[index])
        )
        return bit_count(bitmap[index].bitwiseXOR(nearest))

    return sum(map(count_differing_bits, range(PARITY_WORDS)))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    pairs = stored(pairs.distinct())
    hot_nodes = find_hot_keys(
        pairs.selectExpr("explode(array(a, b)) AS node"), ["node"], _PAIRS_PER_CHUNK
    )
    for side, other_side in ("ab", "ba"):
        side_sets = shingle_sets.selectExpr(
            f"node AS {side}", f"shingles AS {side}_set"
        )
        pairs = salted_join_with_hot_keys(
            pairs, side_sets, hot_nodes.toDF(side, "pieces"), other_side
        )
    overlap = _shingle_count(array_intersect("a_set", "b_set"))
    is_match = _meets_jaccard_threshold(
        overlap, _shingle_count("a_set") + _shingle_count("b_set"), similarity
    )
    return stored(pairs.where(is_match).select("a", "b"))


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, similarity: Fraction
) -> Column:
    return overlap * (similarity.denominator + similarity.numerator) >= (
        total_size * similarity.numerator
    )


def _shingle_count(shingles: Column | str) -> Column:
    return F.size(shingles).cast("long")
