"""Detect benchmark items in a corpus, even if their numbers, names and units were changed.

Both sides are tokenized literally and as templates, split into sliding windows, and joined on the
window hashes. A size-bounded Bloom filter drops nearly all corpus windows on the map side, so only
likely matches are shuffled. Aligned matches are then checked for consistent slot values: a
reparameterised question substitutes each value the same way throughout, while a text that merely
shares its wording does not.

A window of mostly placeholders would match any table of numbers, so matching is seed-and-extend:
only windows with enough plain words seed an alignment between a text and an item, and the
remaining windows are compared within that alignment.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerfold.llm.blocks import prefix_sums, iter_text_blocks, window_hashes
from ledgerfold.llm.corpus import (
    skew_aware_join,
    rows_not_in,
    stored,
    texts_by_key,
    text_or_empty,
)
from ledgerfold.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    Tokenization,
    iter_tokenizations,
)
from ledgerfold.operators.merge import first_per_key

# Window size in tokens. A shorter item is one window, unless it is too short to match reliably.
WINDOW_TOKENS = 8
MIN_ITEM_TOKENS = 5

# A document contains an item if matching windows cover this many item tokens, or all of them.
MIN_MATCHED_TOKENS = 13

# The Bloom filter has 256 bits per benchmark window, capped at 2**27 bits (16 MB).
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (37, 10)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_matched_tokens: int = MIN_MATCHED_TOKENS
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``matches`` sorted by item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match holds the ``item_id``, the
    ``coverage`` of the item's tokens, and ``is_reparameterised``, set if slot values differ.

    Null and empty texts match nothing, on either side. Long texts are not truncated. Duplicate rows
    get the same result, and duplicate items are matched once. Only the first occurrence of a window
    within an item counts, so an item that just repeats a few words matches nothing.
    Empty input returns no rows, and other columns are ignored.
    """
    match = struct("item_id", "coverage", "is_reparameterised")
    matches = _match_benchmark_items(docs, benchmark, min_matched_tokens)
    by_key = matches.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return (
        texts_by_key(docs)
        .join(by_key, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("matches").alias("contaminated"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_matched_tokens: int = MIN_MATCHED_TOKENS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any ``benchmark`` item."""
    matches = _match_benchmark_items(docs, benchmark, min_matched_tokens)
    return rows_not_in(docs, stored(matches.select("key").distinct()))


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, min_matched_tokens: int
) -> DataFrame:
    """Return the best match, literal or template, for each row ``key`` and ``item_id``."""
    item_key = struct("item_id", F.hash(text_or_empty()).alias("text_hash"))
    items = benchmark.select(
        item_key.alias("key"), text_or_empty().alias("text")
    ).distinct()
    windows = stored(
        _extract_windows(items, range(MIN_ITEM_TOKENS, WINDOW_TOKENS + 1))
        .where(size("values") == least("tokens", lit(WINDOW_TOKENS)))
        .withColumnsRenamed(
            {
                "key": "item",
                "tokens": "item_tokens",
                "at": "item_at",
                "values": "expected",
            }
        )
    )
    # Deduplicate seeds, or a periodic text and item would align at every pair of positions.
    seeds = stored(
        first_per_key(windows.where("is_seed"), ["item", "window"], [asc("item_at")])
    )
    widths = [width for (width,) in seeds.select(size("kinds")).distinct().collect()]
    doc_windows = stored(
        _extract_windows(
            texts_by_key(docs), widths, _build_bloom_filter(windows)
        ).selectExpr("key", "window", "at", "values AS found", "is_seed")
    )
    seed_matches = _match_seeds(doc_windows, seeds)
    extended_matches = _extend_seed_matches(
        doc_windows, seeds, windows.where("NOT is_seed")
    )
    # Also score seeds on their own, so a conflict in a list of values cannot void their match.
    aligned_windows = seed_matches.withColumn("is_extended", lit(False)).unionByName(
        extended_matches.withColumn("is_extended", lit(True))
    )
    tokens = aligned_windows.select(
        "key",
        "item",
        "is_template",
        "item_tokens",
        "shift",
        "is_extended",
        inline(
            arrays_zip(_item_positions().alias("place"), "kinds", "expected", "found")
        ),
    )
    group_cols = ["key", "item", "is_template", "item_tokens"]
    num_matched = size(array_distinct(flatten(collect_set("places")))).alias("matched")
    coverage = (col("matched") / col("item_tokens")).alias("coverage")
    best_match = F.max(
        struct(coverage, (~col("is_changed")).alias("is_verbatim"))
    ).alias("best")
    return (
        _consistent_alignments(tokens, [*group_cols, "shift", "is_extended"])
        .groupBy(*group_cols)
        .agg(num_matched, bool_or("is_changed").alias("is_changed"))
        .where(col("matched") >= least("item_tokens", lit(min_matched_tokens)))
        .groupBy("key", "item.item_id")
        .agg(best_match)
        .selectExpr(
            "key",
            "item_id",
            "best.coverage",
            "NOT best.is_verbatim AS is_reparameterised",
        )
    )


def _match_seeds(doc_windows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join document windows to the items' ``seeds`` and add their position offset as ``shift``."""
    matches = skew_aware_join(
        doc_windows.where("is_seed"), seeds, "window", "key"
    ).drop("is_seed")
    return matches.withColumn("shift", col("at") - col("item_at"))


def _extend_seed_matches(
    doc_windows: DataFrame, seeds: DataFrame, non_seeds: DataFrame
) -> DataFrame:
    """For items with non-seed windows, return all windows that match at a seed match's shift."""
    item_seeds = stored(seeds.join(non_seeds, ["item", "is_template"], "left_semi"))
    shifts = stored(
        _match_seeds(doc_windows, item_seeds).select("key", "item", "shift").distinct()
    )
    return (
        skew_aware_join(shifts, item_seeds.unionByName(non_seeds), "item", "key")
        .withColumn("at", col("item_at") + col("shift"))
        .join(doc_windows, ["key", "at", "window"])
        .drop("is_seed")
    )


def _item_positions() -> Column:
    return sequence("item_at", col("item_at") + size("kinds") - 1)


def _consistent_alignments(
    tokens: DataFrame, alignment_cols: Sequence[str]
) -> DataFrame:
    """Return each alignment's covered item positions (``places``) and ``is_changed`` flag.

    An alignment is kept only if each of the item's slot values has a single replacement, and no
    two names share one.
    """
    is_slot = col("kinds").isin(NUMBER, UNIT, NAME)
    is_name = col("kinds") == NAME

    def count_distinct(condition: Column, *columns: str) -> Column:
        return size(collect_set(when(condition, xxhash64(*columns))))

    is_consistent = (
        count_distinct(is_slot, "expected", "found")
        == count_distinct(is_slot, "expected")
    ) & (count_distinct(is_name, "expected") == count_distinct(is_name, "found"))
    alignments = tokens.groupBy(*alignment_cols).agg(
        sort_array(collect_set("place")).alias("places"),
        bool_or(col("expected") != col("found")).alias("is_changed"),
        is_consistent.alias("is_consistent"),
    )
    return alignments.where("is_consistent")


def _build_bloom_filter(windows: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of 64-bit words, setting two bits per ``window``."""
    num_bits = min(256 << windows.count().bit_length(), _MAX_FILTER_BITS)
    probes = (
        shiftrightunsigned("window", n).bitwiseAND(num_bits - 1) for n in _PROBE_SHIFTS
    )
    nonzero_words = (
        windows.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitset)


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], wanted: Broadcast | None = None
) -> DataFrame:
    """Extract literal and template windows of ``widths``; ``wanted`` optionally Bloom-filters them."""
    return texts.mapInArrow(
        partial(_extract_window_batches, widths, wanted),
        f"key {texts.schema['key'].dataType.simpleString()}, window long, is_template boolean,"
        " tokens long, at long, kinds array<byte>, values array<long>, is_seed boolean",
    )


def _extract_window_batches(
    widths: Sequence[int], wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for tokens in iter_tokenizations(block["text"]):
            for width in widths:
                hashes = (
                    window_hashes(tokens.form, width).view(np.int64)
                    ^ tokens.is_template
                )
                starts = (
                    _probe_bloom_filter(hashes, wanted.value)
                    if wanted
                    else np.arange(len(hashes))
                )
                yield _build_window_batch(block["key"], tokens, hashes, starts, width)


def _probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that have both bits set in the Bloom filter."""

    def is_bit_set(values: np.ndarray, shift: int) -> np.ndarray:
        bit = values >> shift & (64 * len(bitset) - 1)
        return bitset.take(bit >> 6) >> (bit & 63) & 1 == 1

    candidates = np.flatnonzero(is_bit_set(hashes, _PROBE_SHIFTS[0]))
    return candidates[is_bit_set(hashes[candidates], _PROBE_SHIFTS[1])]


def _build_window_batch(
    keys: pa.Array,
    tokens: Tokenization,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a row for each window that lies within one text, if that text has a seed window."""
    starts = starts[tokens.row[starts] == tokens.row[starts + width - 1]]
    token_indices = starts[:, None] + np.arange(width)
    is_seed = 2 * (tokens.kind[token_indices] == WORD).sum(axis=1) >= width - 2
    has_seed = np.isin(tokens.row[starts], tokens.row[starts[is_seed]])
    token_indices = token_indices[has_seed]
    is_seed = is_seed[has_seed]
    starts = token_indices[:, 0]
    list_offsets = np.arange(len(token_indices) + 1) * width
    row = tokens.row[starts]
    token_counts = np.bincount(tokens.row)
    kinds = tokens.kind[token_indices.ravel()]
    values = tokens.value[token_indices.ravel()]
    return pa.record_batch(
        {
            "key": keys.take(row),
            "window": hashes[starts],
            "is_template": np.full(len(row), tokens.is_template),
            "tokens": token_counts[row],
            "at": starts - prefix_sums(token_counts)[row],
            "kinds": pa.ListArray.from_arrays(list_offsets, kinds),
            "values": pa.ListArray.from_arrays(list_offsets, values.view(np.int64)),
            "is_seed": is_seed,
        }
    )
