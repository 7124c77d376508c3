"""What tasks do to find repeated passages: cut texts into pieces, and search shards of pieces.

A window is any ``min_bytes`` bytes of a text. Its anchor is the least hash of the ``anchor_bytes``
long strings within it, so equal windows have equal anchors wherever they lie. A piece is the text
under consecutive windows with one anchor. ``repeated_passages`` moves the pieces between tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from ledgerfold.llm.blocks import (
    get_text_buffers,
    find_equal_runs,
    group_indices,
    positions_in_group,
    find_runs,
    slice_by_size,
    iter_text_blocks,
    window_hashes,
)
from ledgerfold.llm.suffix_array import (
    LcpInterval,
    SuffixArray,
    maximal_repeats,
    build_suffix_array,
)

# Hashing needs eight bytes per byte of text, so process chunks that fit in the CPU cache.
_BATCH_BYTES = 1 << 16

# Small shards are sorted together, up to this many suffixes.
_SUFFIX_BATCH_SIZE = 10_000

RepeatReporter = Callable[
    [pa.RecordBatch, SuffixArray, list[LcpInterval]], pa.RecordBatch
]


def cut_blocks(
    min_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces: ``key``, ``start``, ``length``, ``anchor``, ``digest``, ``recurs``.

    If ``recurs`` is false, the piece is guaranteed to contain its anchor only once.
    """
    for batch in batches:
        pieces = []
        for block in iter_text_blocks([batch], _BATCH_BYTES):
            data, offsets = get_text_buffers(block["text"])
            for start in range(0, len(data) - min_bytes + 1, _BATCH_BYTES):
                chunk = data[start : start + _BATCH_BYTES + min_bytes - 1]
                pieces.append(
                    _split_into_pieces(
                        block["key"], chunk, offsets - start, min_bytes, anchor_bytes
                    )
                )
        if pieces:
            yield from pa.Table.from_batches(pieces).combine_chunks().to_batches(50_000)


def _split_into_pieces(
    keys: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
) -> pa.RecordBatch:
    hashes_per_window = min_bytes - anchor_bytes + 1
    hashes = window_hashes(data, anchor_bytes)
    anchors = _sliding_extreme(np.minimum, hashes, hashes_per_window)

    text_bounds = np.clip(offsets, 0, len(data))
    lengths = np.diff(text_bounds)
    n_windows = np.maximum(lengths - min_bytes + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )
    runs = find_runs(
        is_window_start, text_bounds, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    )
    # Only periodic text keeps an anchor for more than hashes_per_window windows. Split such runs.
    pieces_per_run = -((runs.start - runs.end) // hashes_per_window)
    run_idx = group_indices(pieces_per_run)
    start = runs.start[run_idx] + positions_in_group(pieces_per_run) * hashes_per_window
    end = np.minimum(start + hashes_per_window, runs.end[run_idx]) + min_bytes - 1

    is_anchor = hashes == _sliding_extreme(
        np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
    )
    sorted_anchors = np.sort(hashes[is_anchor])
    anchor = anchors[start]
    counts = np.searchsorted(sorted_anchors, anchor, "right") - np.searchsorted(
        sorted_anchors, anchor
    )
    view = memoryview(data)
    bounds = zip(start.tolist(), end.tolist(), strict=True)
    return pa.record_batch(
        {
            "key": keys.take(runs.row[run_idx]),
            "start": (start - offsets[runs.row[run_idx]]).astype(np.int32),
            "length": (end - start).astype(np.int32),
            "anchor": anchor.view(np.int64),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(view[a:b]) for a, b in bounds], pa.binary()
            ),
            "recurs": counts > 1,
        }
    )


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum or maximum over windows of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def search_shards(
    min_bytes: int, report: RepeatReporter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the maximal repeats among distinct pieces, which must be sorted by ``anchor``.

    The suffix array has one suffix for each window that could match another. A piece with a
    ``count`` above one represents several duplicates, so it is added a second time in full.
    """
    for pieces in _rebatch_by_anchor(batches):
        shard_starts, shard_sizes = find_equal_runs(pieces["anchor"].to_numpy())
        is_candidate = np.repeat(shard_sizes > 1, shard_sizes) | np.asarray(
            pieces["recurs"]
        )
        n_windows = np.where(
            is_candidate, pieces["length"].to_numpy() - min_bytes + 1, 1
        )
        row_bounds = np.append(shard_starts, len(pieces))
        for shards in slice_by_size(
            np.add.reduceat(n_windows, shard_starts), _SUFFIX_BATCH_SIZE
        ):
            rows = slice(row_bounds[shards.start], row_bounds[shards.stop])
            batch = pieces[rows]
            duplicate_idx = np.flatnonzero(batch["count"].to_numpy() > 1)
            piece_idx = np.append(group_indices(n_windows[rows]), duplicate_idx)
            start = np.append(
                positions_in_group(n_windows[rows]), np.zeros_like(duplicate_idx)
            )
            suffixes = build_suffix_array(
                *get_text_buffers(batch["text"]), piece_idx, start
            )
            if repeats := list(maximal_repeats(suffixes, min_bytes)):
                yield report(batch, suffixes, repeats)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all rows with the same anchor are in one batch."""
    pending = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        last_shard_start = int(find_equal_runs(rows["anchor"].to_numpy())[0][-1])
        if last_shard_start:
            yield rows[:last_shard_start]
        pending = [rows[last_shard_start:]]
    yield from pending


def covered_ranges(
    pieces: pa.RecordBatch, suffixes: SuffixArray, repeats: list[LcpInterval]
) -> pa.RecordBatch:
    """Report the merged byte ranges that the repeats cover in each piece."""
    max_length = np.zeros(len(suffixes.start), np.int64)
    for first, stop, length in reversed(repeats):
        max_length[first:stop] = length
    # Offset the pieces by this stride so that ranges from different pieces never touch.
    stride = int(suffixes.start.max() + max_length.max()) + 1
    start = (suffixes.string * stride + suffixes.start)[max_length > 0]
    order = np.argsort(start)
    start = start[order]
    end = np.maximum.accumulate(start + max_length[max_length > 0][order])
    has_gap = start[1:] > end[:-1]
    start = start[np.append(True, has_gap)]
    end = end[np.append(has_gap, True)]
    null_ids = pa.nulls(len(start), pa.binary())
    return _build_repeat_batch(
        pieces, start // stride, start % stride, end - start, null_ids
    )


def all_occurrences(
    pieces: pa.RecordBatch, suffixes: SuffixArray, repeats: list[LcpInterval]
) -> pa.RecordBatch:
    """Report every occurrence of each repeat, identified by a digest of its bytes."""
    first, stop, length = np.array(repeats).T
    texts = pieces["text"].take(suffixes.string[first]).to_pylist()
    repeat_ids = [
        xxhash.xxh3_128_digest(text[offset : offset + size])
        for text, offset, size in zip(texts, suffixes.start[first], length, strict=True)
    ]
    repeat_idx = group_indices(stop - first)
    suffix_idx = first[repeat_idx] + positions_in_group(stop - first)
    piece_idx = suffixes.string[suffix_idx]
    start = suffixes.start[suffix_idx]
    return _build_repeat_batch(
        pieces,
        piece_idx,
        start,
        length[repeat_idx],
        pa.array(repeat_ids).take(repeat_idx),
    )


def _build_repeat_batch(
    pieces: pa.RecordBatch,
    piece_idx: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    repeat_ids: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pieces["digest"].take(piece_idx),
            "start": start.astype(np.int32),
            "length": length.astype(np.int32),
            "repeat": repeat_ids,
        }
    )
