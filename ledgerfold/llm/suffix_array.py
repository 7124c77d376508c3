"""Build an enhanced suffix array over short byte strings and find their maximal repeats.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ledgerfold.llm.blocks import group_indices, positions_in_group

# This byte never occurs in valid UTF-8, so it is a safe string terminator.
_TERMINATOR = 0xFF


class SuffixArray(NamedTuple):
    """Sorted suffixes, each identified by its source ``string`` index and ``start`` offset.

    ``common`` is the length of the longest common prefix (LCP) with the next suffix. ``preceding``
    is the byte before each suffix, or a unique sentinel if the suffix starts its string.
    """

    string: np.ndarray
    start: np.ndarray
    common: np.ndarray
    preceding: np.ndarray


class LcpInterval(NamedTuple):
    """The suffix array range ``[first, stop)`` with all occurrences of a ``length``-byte repeat."""

    first: int
    stop: int
    length: int


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, string_ids: np.ndarray, starts: np.ndarray
) -> SuffixArray:
    """Sort the suffixes given by ``string_ids`` and ``starts``. They are copied, so keep them short."""
    lengths = np.diff(offsets)
    width = int(lengths.max()) + 1
    padded = np.full((len(lengths), width + int(starts.max())), _TERMINATOR, np.uint8)
    padded[group_indices(lengths), positions_in_group(lengths)] = data
    suffixes = np.ascontiguousarray(
        sliding_window_view(padded, width, axis=1)[string_ids, starts]
    )
    as_binary = pa.Array.from_buffers(
        pa.binary(width), len(starts), [None, pa.py_buffer(suffixes)]
    )
    order = pc.sort_indices(as_binary).to_numpy()
    string_ids = string_ids[order]
    starts = starts[order]
    suffixes = suffixes[order]

    mismatch = suffixes[:-1] != suffixes[1:]
    suffix_lengths = lengths[string_ids] - starts
    mismatch[
        np.arange(len(mismatch)), np.minimum(suffix_lengths[:-1], suffix_lengths[1:])
    ] = True
    preceding = np.where(
        starts > 0, padded[string_ids, starts - 1], 256 + np.arange(len(starts))
    )
    return SuffixArray(
        string_ids, starts, np.append(mismatch.argmax(axis=1), 0), preceding
    )


def maximal_repeats(suffixes: SuffixArray, min_length: int) -> Iterator[LcpInterval]:
    """Yield maximal repeats of at least ``min_length`` bytes, child intervals before parents.

    Traverses the LCP interval tree bottom-up with a stack. Every interval is right-maximal. It is
    also left-maximal if its suffixes are not all preceded by the same byte.
    """
    depths = np.where(suffixes.common >= min_length, suffixes.common, 0)
    is_left_diverse = np.append(
        False, (np.diff(suffixes.preceding) != 0) & (depths[:-1] > 0)
    )
    last_change = np.maximum.accumulate(
        np.where(is_left_diverse, np.arange(len(depths)), 0)
    )
    # Skip subtrees whose suffixes all follow the same byte, as they contain no maximal repeats.
    subtree_ids = np.append(0, np.cumsum(depths[:-1] == 0))
    indices = np.flatnonzero(np.bincount(subtree_ids, is_left_diverse)[subtree_ids])

    open_intervals = [(0, 0)]
    steps = zip(
        indices.tolist(),
        depths[indices].tolist(),
        last_change[indices].tolist(),
        strict=True,
    )
    for index, depth, change_index in steps:
        first = index
        while open_intervals[-1][0] > depth:
            length, first = open_intervals.pop()
            if change_index > first:
                yield LcpInterval(first, index + 1, length)
        if open_intervals[-1][0] < depth:
            open_intervals.append((depth, first))
