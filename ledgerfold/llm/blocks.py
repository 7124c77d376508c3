"""NumPy utilities for splitting a task's texts into blocks and words, and for hashing them."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process texts in blocks of about this size to bound memory usage.
BLOCK_BYTES = 1 << 20

# An odd multiplier for polynomial hashes modulo 2**64.
_BASE = 0x9E3779B97F4A7C15

# Hashing is vectorised for spans up to this many bytes; longer spans are hashed individually.
_SHORT_SPAN = 48
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered spans of a block, each with its text's ``row`` and block-relative offsets."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``max_size``; an oversized item gets its own."""
    offsets = prefix_sums(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with about ``block_bytes`` of ``text``; a longer text gets its own block."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(
    mask: np.ndarray, offsets: np.ndarray, splits: np.ndarray | None = None
) -> Spans:
    """Find maximal runs of true values in ``mask``, broken at text boundaries and ``splits``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    if splits is not None:
        continues_run[splits] = False
    start = np.flatnonzero(mask & ~continues_run[:-1])
    end = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(group_indices(np.diff(np.searchsorted(start, offsets))), start, end)


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the spans of words delimited by ASCII whitespace."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    offsets = prefix_sums(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each key in ``queries``, or ``default`` if it is not in ``keys``."""
    indices = pc.index_in(queries, value_set=pa.array(keys)).fill_null(len(keys))
    return np.append(values, values.dtype.type(default))[indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each span's bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    hashes = length.astype(np.uint64) * _BASE
    hashes = mix64(hashes ^ (uint64_view[start] & _BYTE_MASKS[np.minimum(length, 8)]))
    pending = np.flatnonzero((length > 8) & (length <= _SHORT_SPAN))
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = length[pending] - offset
        chunk = (
            uint64_view[start[pending] + offset] & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    long = np.flatnonzero(length > _SHORT_SPAN)
    view = memoryview(padded)
    bounds = zip(start[long].tolist(), end[long].tolist(), strict=True)
    hashes[long] = np.array(
        [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds], np.uint64
    )
    return hashes


def hash_byte_strings(values: Iterable[bytes]) -> np.ndarray:
    """Hash each byte string with ``span_hashes``."""
    data, offsets = get_text_buffers(pa.array(list(values), pa.binary()))
    return span_hashes(data, offsets[:-1], offsets[1:])


def extend_hashes(
    hashes: np.ndarray, suffix_hashes: np.ndarray, count: int = 1
) -> np.ndarray:
    """Extend each rolling hash by a suffix of ``count`` values, given the suffix's hash."""
    extended = hashes * np.uint64(pow(_BASE, count, 1 << 64))
    extended += suffix_hashes
    return extended


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling hash of every window of ``width`` values by repeated doubling."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64, copy=False)
    size = 1
    for bit in f"{width:b}"[1:]:
        hashes = extend_hashes(hashes[:-size], hashes[size:], size)
        size = 2 * size
        if bit == "1":
            hashes = extend_hashes(hashes[:-1], values[size:])
            size = size + 1
    return hashes
