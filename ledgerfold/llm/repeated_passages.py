"""Find and remove passages that occur more than once in a corpus, using sharded suffix arrays.

A suffix array of the whole corpus would not fit in one task. Texts are therefore split into short,
overlapping pieces such that all occurrences of a passage produce pieces with the same anchor; see
``passage_pieces``. Pieces that share an anchor form a shard, and shards are searched independently.

Text is shuffled only for anchors that occur more than once, and identical pieces are deduplicated
first. An oversized shard is treated as its own corpus and split recursively with longer anchors,
up to the full window length. No repeats are missed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerfold.llm.corpus import skew_aware_join, picked, row_key, stored, texts_by_key
from ledgerfold.llm.passage_pieces import (
    RepeatReporter,
    all_occurrences,
    covered_ranges,
    cut_blocks,
    search_shards,
)
from ledgerfold.llm.spans import let
from ledgerfold.operators.skew import (
    find_hot_keys_from_counts,
    salted_join_with_hot_keys,
)

MIN_BYTES = 200

# Maximum distinct pieces per shard. Sorting them takes up to 150 MB at the default length.
SHARD_PIECES = 1_000

# Each time a shard is split again, the number of windows per piece shrinks by this factor.
_REFINEMENT = 12

# In UTF-8, up to three continuation bytes in this range follow the first byte of a character.
_UTF8_CONTINUATION_RANGE = (b"\x80", b"\xbf")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept_bytes``.

    A byte of UTF-8 text is removed if it is in a window of ``min_bytes`` bytes that also occurs
    elsewhere, even in the same text or overlapping itself. All occurrences are removed, including
    those in duplicate rows. Passages never cross text boundaries. Ranges have a ``start`` and an
    exclusive ``end``, and may split a character. A null or empty text has zero bytes. Texts are
    searched in full. Empty input returns no rows, and other columns are ignored.
    """
    texts = _binary_texts(docs)
    return _with_removal_ranges(texts, texts, min_bytes, shard_pieces).select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        "removed",
        _remove_ranges(col("text"), col("removed")).alias("kept_bytes"),
    )


def cut_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Return ``docs`` with the ranges found by ``remove_repeated_passages`` removed from ``text``.

    If any byte of a character is removed, the whole character is, so the text stays valid UTF-8.
    No rows are dropped, a null text stays null, and other columns are returned unchanged.
    """

    def strip_repeats(data: Column) -> Column:
        kept_bytes = _remove_ranges(
            data, _expand_to_char_boundaries(data, col("removed"))
        )
        return when(data.isNotNull(), kept_bytes.cast("string"))

    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        _with_removal_ranges(rows, _binary_texts(docs), min_bytes, shard_pieces)
        .withColumn("text", let(col("row.text").cast("binary"), strip_repeats))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_bytes`` bytes.

    The columns are ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and the byte ``start``.
    A long repeat is reported in overlapping parts if it is periodic or if a substring occurs more
    often than the whole. Duplicate rows count as repeats of each other but are listed once.
    """
    repeats = _find_repeats(
        _binary_texts(docs), min_bytes, shard_pieces, all_occurrences
    )
    parts = stored(repeats.distinct())
    # Shards report a long repeat in parts. Parts of one repeat occur at the same positions up to a
    # constant offset, so they share a checksum of their positions relative to the first occurrence.
    first_occurrences = stored(
        parts.groupBy("repeat").agg(F.min(struct("key", "start")).alias("first"))
    )
    positions = stored(
        skew_aware_join(parts, first_occurrences, "repeat", "key").selectExpr(
            "repeat",
            "length",
            "key",
            "first.start AS start",
            "start - first.start AS shift",
        )
    )
    checksums = (bit_xor(xxhash64(lit(seed), "key", "shift")) for seed in range(2))
    layouts = positions.groupBy("repeat", "start", "length").agg(
        array(*checksums).alias("layout"), count("*").alias("n_occurrences")
    )
    aggregates = min_by("repeat", "start").alias("repeat"), F.max(
        "n_occurrences"
    ).alias("total")
    groups = stored(_merge_ranges(layouts, "layout", *aggregates).drop("layout"))
    return skew_aware_join(
        positions.select("repeat", "key", "shift"), groups, "repeat", "key"
    ).selectExpr(
        "lower(hex(repeat)) AS group_id",
        "end - start AS length",
        "total AS n_occurrences",
        "key.doc_id",
        "start + shift AS start",
    )


def _binary_texts(docs: DataFrame) -> DataFrame:
    return texts_by_key(docs).withColumn("text", col("text").cast("binary"))


def _with_removal_ranges(
    rows: DataFrame, texts: DataFrame, min_bytes: int, shard_pieces: int
) -> DataFrame:
    """Add a ``removed`` column to ``rows`` with the byte ranges to remove for each ``key``."""
    covered = _find_repeats(texts, min_bytes, shard_pieces, covered_ranges)
    ranges = sort_array(collect_list(struct("start", "end"))).alias("removed")
    removals = stored(_merge_ranges(covered, "key").groupBy("key").agg(ranges))
    range_count = removals.agg(F.sum(size("removed"))).first()[0] or 0
    joined = picked(rows, removals, "key", "left", at_most=range_count)
    return joined.withColumn("removed", coalesce("removed", array()))


def _find_repeats(
    texts: DataFrame,
    min_bytes: int,
    shard_pieces: int,
    report: RepeatReporter,
    level: int = 0,
) -> DataFrame:
    """Return the repeats emitted by ``report`` as ``key``, ``start``, ``length``, ``repeat``."""
    if min_bytes < 1:
        raise ValueError("A passage needs at least one byte")
    anchor_bytes = min_bytes - (2 * min_bytes // 3) // _REFINEMENT**level
    candidates = _pieces_with_shared_anchors(texts, min_bytes, anchor_bytes)
    pieces = _distinct_pieces(texts, candidates)
    oversized_shards = stored(
        pieces.groupBy("anchor").count().where(col("count") > shard_pieces)
    )

    if anchor_bytes == min_bytes or oversized_shards.isEmpty():
        repeats = _search_pieces(pieces, min_bytes, report)
    else:
        small_shard_pieces = skew_aware_join(
            pieces, oversized_shards, "anchor", "digest", "left_anti"
        )
        text_copies = explode(array_repeat("text", least("count", lit(2)).cast("int")))
        subcorpus = skew_aware_join(
            pieces, oversized_shards, "anchor", "digest", "left_semi"
        ).select(col("digest").alias("key"), text_copies.alias("text"))
        subcorpus_repeats = _find_repeats(
            subcorpus, min_bytes, shard_pieces, report, level + 1
        )
        repeats = _search_pieces(small_shard_pieces, min_bytes, report).unionByName(
            subcorpus_repeats.distinct()
        )

    piece_repeats = stored(repeats.toDF("digest", "offset", "length", "repeat"))
    positions = candidates.select("key", "start", "digest")
    hot_keys = find_hot_keys_from_counts(pieces, ["digest"])
    return salted_join_with_hot_keys(
        positions, piece_repeats, hot_keys, "key"
    ).selectExpr("key", "start + offset AS start", "length", "repeat")


def _pieces_with_shared_anchors(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Locate the pieces whose anchor occurs more than once. Only these can contain a repeat."""
    key_type = texts.schema["key"].dataType.simpleString()
    pieces = stored(
        texts.mapInArrow(
            partial(cut_blocks, min_bytes, anchor_bytes),
            f"key {key_type}, start int, length int, anchor long, digest binary, recurs boolean",
        )
    )
    anchor_count = F.sum(1 + col("recurs").cast("int")).alias("count")
    shared_anchors = stored(
        pieces.groupBy("anchor").agg(anchor_count).where("count > 1")
    )
    return stored(
        salted_join_with_hot_keys(
            pieces,
            shared_anchors,
            find_hot_keys_from_counts(shared_anchors, ["anchor"]),
            "key",
            "left_semi",
        )
    )


def _distinct_pieces(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate pieces, returning each with its ``text`` and occurrence ``count``."""
    piece_columns = ["digest", "anchor", "length", "recurs", "count"]
    pieces_by_key = (
        candidates.groupBy("digest", "anchor", "length")
        .agg(
            F.min(struct("key", "start")).alias("first"),
            bool_and("recurs").alias("recurs"),
            count("*").alias("count"),
        )
        .groupBy("first.key")
        .agg(collect_list(struct("first.start", *piece_columns)).alias("wanted"))
    )

    def extract_pieces(text: Column) -> Column:
        return transform(
            "wanted",
            lambda p: p.withField("text", substring(text, p["start"] + 1, p["length"])),
        )

    candidate_texts = picked(
        texts, stored(candidates.select("key").distinct()), "key", "left_semi"
    )
    source_texts = candidate_texts.dropDuplicates(["key"]).join(pieces_by_key, "key")
    return stored(
        source_texts.select(inline(let(col("text"), extract_pieces))).drop("start")
    )


def _search_pieces(
    pieces: DataFrame, min_bytes: int, report: RepeatReporter
) -> DataFrame:
    return (
        pieces.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(search_shards, min_bytes, report),
            "key binary, start int, length int, repeat binary",
        )
    )


def _merge_ranges(ranges: DataFrame, group_key: str, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent ranges per ``group_key`` into ``start``, ``end`` intervals."""
    window = Window.partitionBy(group_key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("end", col("start") + col("length"))
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy(group_key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("run")
    )


def _expand_to_char_boundaries(data: Column, ranges: Column) -> Column:
    """Expand each byte range to start and end on a UTF-8 character boundary."""

    def find_boundary(offset: Column, step: int) -> Column:
        positions = (offset + step * i for i in range(4))
        return coalesce(
            *(when(~is_continuation_byte(pos), pos) for pos in positions), offset
        )

    def is_continuation_byte(offset: Column) -> Column:
        return substring(data, offset + 1, 1).between(*_UTF8_CONTINUATION_RANGE)

    return transform(
        ranges,
        lambda r: struct(
            find_boundary(r["start"], -1).alias("start"),
            find_boundary(r["end"], 1).alias("end"),
        ),
    )


def _remove_ranges(data: Column, ranges: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], length(text_bytes))
        gaps = zip_with(starts, ends, lambda a, b: substring(text_bytes, a + 1, b - a))
        # array_join only accepts strings. The round-trip cast preserves every byte.
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(data, concat_gaps)
