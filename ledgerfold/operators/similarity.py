"""Edit-distance similarity self-join on names that avoids an all-pairs comparison.

If the shorter name is split into ``max_edits + 1`` segments, at least one occurs unchanged, at
nearly the same offset, in the other name (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011).
This module applies that filter iteratively. Names are grouped into buckets, and an oversized bucket
is split on the segments of each name's unmatched remainder, so common words cannot make the join
quadratic and no matching pair is dropped.

An entry is a name assigned to a ``bucket``, with its unmatched remainder in ``rest``.
``is_anchor`` is true if it represents the shorter name of a pair. ``width`` is the length of an
anchor's remainder.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
)

from ledgerfold.operators.frames import union_by_name
from ledgerfold.operators.skew import (
    find_hot_keys,
    salted_join_with_hot_keys,
    salted_join,
)
from ledgerfold.workspace import materialize

# Maximum number of entries in a bucket whose names are compared pairwise.
BUCKET_SIZE = 128

# Rows per salt bucket when joining rows that all match each other, such as duplicate names.
_DUPLICATES_PER_SALT = 1_000


def find_similar_pairs(
    df: DataFrame, max_edits: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return pairs of rows in the same ``block`` whose ``name`` differs by at most ``max_edits``.

    ``df`` must have a unique ``id``. Each pair appears once, with ``id_a < id_b`` and its
    ``edit_distance``.
    """
    name_counts = materialize(df.groupBy("block", "name").count())
    exact_matches = name_counts.where("count > 1").selectExpr(
        "block", "name", "name AS other_name", "0 AS edit_distance"
    )
    name_pairs = _find_similar_names(name_counts, max_edits, bucket_size).unionByName(
        exact_matches
    )

    def join_rows_on_name(pairs: DataFrame) -> DataFrame:
        return salted_join(
            df, pairs, ["block", "name"], "id", rows_per_piece=_DUPLICATES_PER_SALT
        )

    pairs_with_other_id = join_rows_on_name(name_pairs).selectExpr(
        "block", "other_name AS name", "id AS other_id", "edit_distance"
    )
    return (
        join_rows_on_name(pairs_with_other_id)
        .where("edit_distance > 0 OR id < other_id")
        .withColumns(
            {"id_a": least("id", "other_id"), "id_b": greatest("id", "other_id")}
        )
        .select("id_a", "id_b", "edit_distance")
    )


def _find_similar_names(
    names: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return the unique pairs of different names that are at most ``max_edits`` edits apart."""
    # Within its block, bucket each name by its own length and each possible shorter anchor length.
    entries = (
        names.withColumn(
            "width", expr(f"explode(sequence(len(name) - {max_edits}, len(name)))")
        )
        .where("width >= 0")
        .selectExpr(
            "block",
            "name",
            "xxhash64(block, width) AS bucket",
            "name AS rest",
            "width",
            "width = len(name) AS is_anchor",
        )
    )
    final_entries = []
    while not (
        oversized := _find_oversized_buckets(entries, max_edits, bucket_size)
    ).isEmpty():
        hot_keys = find_hot_keys(entries, ["bucket"])
        final_entries.append(
            salted_join_with_hot_keys(entries, oversized, hot_keys, "name", "left_anti")
        )
        to_split = salted_join_with_hot_keys(
            entries, oversized.where("has_anchor"), hot_keys, "name", "semi"
        )
        entries = materialize(_split_buckets(to_split, max_edits))
    entries = materialize(union_by_name([*final_entries, entries]))

    anchors = entries.where("is_anchor").selectExpr(
        "block", "bucket", "name AS anchor", "rest AS anchor_rest"
    )
    return (
        salted_join(
            entries,
            anchors,
            ["block", "bucket"],
            "name",
            rows_per_piece=_DUPLICATES_PER_SALT,
        )
        .where("(len(anchor), anchor) < (len(name), name)")
        # Prefilter on the remainders: they are shorter than the names and prune most candidates.
        .where(levenshtein("anchor_rest", "rest", max_edits) >= 0)
        .withColumn("edit_distance", levenshtein("anchor", "name", max_edits))
        .where("edit_distance >= 0")
        .selectExpr("block", "anchor AS name", "name AS other_name", "edit_distance")
        .distinct()
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return oversized buckets wide enough to split. In narrower ones, all anchors match each other."""
    return materialize(
        entries.where(col("width") > max_edits)
        .groupBy("bucket")
        .agg(count("*").alias("entries"), bool_or("is_anchor").alias("has_anchor"))
        .where(col("entries") > bucket_size)
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Reassign each entry to one bucket per segment that it might share with an anchor.

    At least one shared segment is preceded by no more edits than segments, and followed by no more
    edits than segments, which bounds its shift.
    """
    segment = col("segment")
    shift = col("shift")
    width = col("width")
    length_diff = length("rest") - width
    segments_after = max_edits - segment
    min_shift = greatest(-segment, length_diff - segments_after)
    max_shift = least(segment, length_diff + segments_after)
    start = floor(segment * width / (max_edits + 1)).cast("int")
    size = floor((segment + 1) * width / (max_edits + 1)).cast("int") - start
    return (
        entries.withColumn("segment", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(sequence(min_shift, max_shift)))
        .withColumns({"start": start + shift, "size": size})
        .where("start >= 0 AND start + size <= len(rest)")
        .selectExpr(
            "block",
            "name",
            "xxhash64(bucket, segment, substr(rest, start + 1, size)) AS bucket",
            "left(rest, start) || substr(rest, start + size + 1) AS rest",
            "width - size AS width",
            "is_anchor AND shift = 0 AS is_anchor",
        )
        .distinct()
    )
