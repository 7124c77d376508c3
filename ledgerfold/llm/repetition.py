"""Measure repetition within each text, by duplicate lines and word n-grams of several lengths.

The metrics and their default thresholds follow Rae et al., "Scaling Language Models: Methods,
Analysis & Insights from Training Gopher" (2021), table A1. Each text is measured independently, so
there is no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerfold.llm.blocks import (
    Spans,
    get_text_buffers,
    find_equal_runs,
    mix64,
    prefix_sums,
    extend_hashes,
    find_runs,
    span_hashes,
    iter_text_blocks,
    find_word_spans,
)
from ledgerfold.llm.corpus import texts_by_id, use_small_batches, text_or_empty

# Maximum fraction of a text's word characters allowed in duplicate n-grams or duplicate lines.
MAX_NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.20

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
)


def measure_repetition(
    docs: DataFrame,
    max_ngram_shares: Mapping[int, float] = MAX_NGRAM_SHARES,
    max_line_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Return each row's ``doc_id``, counts and ``is_repetitive``, set if any threshold is exceeded.

    Words are split on ASCII whitespace, and characters are counted as code points within words.

    - ``n_words``, ``word_chars`` and ``n_symbols`` describe the whole text.
    - ``n_lines`` counts non-blank lines. ``n_dup_lines`` and ``dup_line_chars`` measure those
      that duplicate an earlier line.
    - For each length n, ``repeat_words_n`` counts the words in n-grams that occur more than once.
      ``dup_chars_n`` counts the characters in all but their first occurrences, so a phrase that
      appears twice is penalized once.

    A null or empty text has all-zero counts and is not repetitive, nor is a text exactly at a
    threshold. Texts are never truncated, and duplicate rows are processed independently.
    Empty input returns no rows, and other columns are ignored.
    """
    lengths = sorted(max_ngram_shares)
    columns = [
        *_COUNT_COLUMNS,
        *(f"{prefix}_{n}" for n in lengths for prefix in ("repeat_words", "dup_chars")),
    ]
    counts = texts_by_id(docs).mapInArrow(
        partial(_measure_blocks, lengths),
        ", ".join(f"{name} long" for name in ["doc_id", *columns]),
    )
    return counts.withColumn(
        "is_repetitive", _exceeds_thresholds(counts, max_ngram_shares, max_line_share)
    )


def drop_repetitive(
    docs: DataFrame,
    max_ngram_shares: Mapping[int, float] = MAX_NGRAM_SHARES,
    max_line_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Drop the rows that ``measure_repetition`` would flag as repetitive, in a single pass."""

    @arrow_udf("boolean")
    def is_repetitive(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        block_counts = (
            _measure_repetition(block["text"], sorted(max_ngram_shares))
            for block in blocks
        )
        flags = [
            _exceeds_thresholds(counts, max_ngram_shares, max_line_share)
            for counts in block_counts
        ]
        return pa.chunked_array(flags, pa.bool_()).combine_chunks()

    use_small_batches(docs.sparkSession)
    return docs.where(~is_repetitive(text_or_empty()))


def _exceeds_thresholds(
    counts: DataFrame | Mapping[str, np.ndarray],
    max_ngram_shares: Mapping[int, float],
    max_line_share: float,
) -> Column | np.ndarray:
    """Return whether each text's counts exceed any threshold."""
    exceeded = counts["dup_line_chars"] > max_line_share * counts["word_chars"]
    for length, threshold in max_ngram_shares.items():
        exceeded |= counts[f"dup_chars_{length}"] > threshold * counts["word_chars"]
    return exceeded


def _measure_blocks(
    lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        yield pa.record_batch(
            {"doc_id": block["doc_id"], **_measure_repetition(block["text"], lengths)}
        )


def _measure_repetition(
    texts: pa.Array, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    def count_by_row(row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row, weights, len(texts)).astype(np.int64)

    data, offsets = get_text_buffers(texts)
    words = find_word_spans(data, offsets)
    code_point_offsets = prefix_sums((data & 0xC0) != 0x80)
    word_chars = code_point_offsets[words.end] - code_point_offsets[words.start]
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    line_row, line_chars, dup_lines = _line_stats(data, offsets, words, word_chars)
    counts = {
        "n_words": count_by_row(words.row),
        "word_chars": count_by_row(words.row, word_chars),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_lines": count_by_row(line_row),
        "n_dup_lines": count_by_row(line_row[dup_lines]),
        "dup_line_chars": count_by_row(line_row[dup_lines], line_chars[dup_lines]),
    }
    hashes = span_hashes(data, words.start, words.end)
    for length, starts, seen_before in _repeated_ngrams(
        hashes, words.row, max(lengths, default=0)
    ):
        if length in lengths:
            repeat_words = _covered_positions(starts, length)
            dup_words = _covered_positions(starts[seen_before], length)
            counts[f"repeat_words_{length}"] = count_by_row(words.row[repeat_words])
            counts[f"dup_chars_{length}"] = count_by_row(
                words.row[dup_words], word_chars[dup_words]
            )
    return counts


def _line_stats(
    data: np.ndarray, offsets: np.ndarray, words: Spans, word_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's row and word character count, and the indices of duplicates."""
    lines = find_runs(data != ord("\n"), offsets)
    cumulative_chars = prefix_sums(word_chars)
    line_chars = np.diff(
        cumulative_chars[np.searchsorted(words.start, lines.end)], prepend=0
    )
    row, start, end, line_chars = (
        column[line_chars > 0] for column in (*lines, line_chars)
    )
    repeated_idx, seen_before = _find_duplicate_hashes(
        extend_hashes(mix64(row), span_hashes(data, start, end))
    )
    return row, line_chars, repeated_idx[seen_before]


def _repeated_ngrams(
    word_hashes: np.ndarray, row: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the starts of n-grams repeated in their text, and a seen-before mask.

    An n-gram can repeat only if its first n - 1 words do, so only those hashes are extended.
    """
    text_ends = np.cumsum(np.bincount(row))
    starts = np.arange(len(word_hashes))
    hashes = mix64(row)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[row[starts]]
        starts = starts[in_bounds]
        hashes = extend_hashes(hashes[in_bounds], word_hashes[starts + length - 1])
        repeated_idx, seen_before = _find_duplicate_hashes(hashes)
        starts = starts[repeated_idx]
        hashes = hashes[repeated_idx]
        yield length, starts, seen_before


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-unique hashes, and a mask of the occurrences after the first."""
    order = np.argsort(hashes)
    starts, sizes = find_equal_runs(hashes[order])
    is_repeated = np.ones(len(hashes), bool)
    seen_before = np.ones(len(hashes), bool)
    is_repeated[order[starts[sizes == 1]]] = False
    seen_before[np.minimum.reduceat(order, starts)] = False
    return np.flatnonzero(is_repeated), seen_before[is_repeated]


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the positions covered by windows of ``length`` at ``starts``, which must be sorted."""
    distance_to_next = np.diff(starts, append=np.iinfo(np.int64).max)
    offsets = np.arange(length)
    return (starts[:, None] + offsets)[offsets < distance_to_next[:, None]]
