"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity").

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two signature values per pass
over a set. The two are sampled without replacement, so the estimator has lower variance than
MinHash and remains unbiased.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerfold.llm.blocks import (
    get_text_buffers,
    mix64,
    span_hashes,
    iter_text_blocks,
    window_hashes,
    find_word_spans,
)

# Six values per band avoid bucket collisions between texts that share only a line or a passage.
PERMUTATIONS_PER_BAND = 3

# The length of a set's parity bitmap, in 64-bit words.
PARITY_WORDS = 8

_SHINGLE_BATCH_SIZE = 1024


def bands_for(similarity: float, miss_probability: float) -> int:
    """Return the LSH band count that limits misses at ``similarity`` to ``miss_probability``."""
    band_miss_prob = 1 - similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(miss_probability, band_miss_prob)) if band_miss_prob else 1
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    words = find_word_spans(data, offsets)
    hashes = span_hashes(data, words.start, words.end)
    shingles = mix64(window_hashes(hashes, shingle_words))
    for start, stop in pairwise(np.searchsorted(words.start, offsets).tolist()):
        if stop - start < shingle_words:
            yield mix64(window_hashes(hashes[start:stop], max(stop - start, 1)))
        else:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def permutation_multipliers(count: int) -> np.ndarray:
    """Return fixed pseudorandom odd multipliers, each of which permutes the 32-bit integers."""
    return mix64(np.arange(1, count + 1)).astype(np.uint32) | np.uint32(1)


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum and maximum shingle hash under each permutation, as two columns."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    max_hashes = np.zeros(len(multipliers), np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        permuted = np.multiply.outer(multipliers, batch)
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return np.stack([min_hashes, max_hashes], axis=1)


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute an LSH bucket per signature and band by hashing the band's index and values."""
    pairs = signatures.view(np.uint64).reshape(
        len(signatures), bands, PERMUTATIONS_PER_BAND
    )
    buckets = mix64(np.arange(bands))
    for permutation in range(PERMUTATIONS_PER_BAND):
        buckets = mix64(buckets ^ pairs[:, :, permutation])
    return buckets.view(np.int64)


def sketch_blocks(
    shingle_words: int, bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``key`` with its shingle count, ``buckets`` and set ``digest`` (null if empty)."""
    multipliers = permutation_multipliers(bands * PERMUTATIONS_PER_BAND)
    for block in iter_text_blocks(batches):
        sets = list(shingle_sets(block["text"], shingle_words))
        buckets = band_buckets(
            np.array([compute_signature(shingles, multipliers) for shingles in sets]),
            bands,
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "key": block["key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": pa.array(digests, pa.binary()),
                "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
            }
        )


def shingle_blocks(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with its full set of ``shingles`` and their ``parity`` bitmap."""
    for block in iter_text_blocks(batches):
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(block["text"], shingle_words)
        ]
        yield pa.record_batch(
            {
                "node": block["node"],
                "shingles": pa.array(sets, pa.list_(pa.int64())),
                "parity": pa.array(map(_parity_bitmap, sets), pa.list_(pa.int64())),
            }
        )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    num_bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )
