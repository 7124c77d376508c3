"""Vocabulary for the quality model: words repeated in the reference corpus, plus word shapes.

Singleton and unseen words fall back to their shape, which encodes their character classes, how they
start and end, and their approximate length. Singletons thus teach the model where to expect
out-of-vocabulary words: rare names get a low penalty, while all-caps text, markup and word lists
get a high one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.blocks import (
    BLOCK_BYTES,
    get_text_buffers,
    find_equal_runs,
    look_up,
    positions_in_group,
    prefix_sums,
    span_hashes,
    iter_text_blocks,
    find_word_spans,
)
from ledgerfold.llm.corpus import stored

# Id 0 is padding. Shape ids follow these special ids, and word ids come last. Both are assigned
# by descending frequency, since small ids compress well.
START, END, UNKNOWN = 1, 2, 3

# N-gram models score a long run of the same word as fluent text, so consecutive occurrences
# beyond this limit are mapped to UNKNOWN.
MAX_CONSECUTIVE_REPEATS = 3

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_ASCII = 8
_SYMBOL = 16


def _byte_kind(byte: bytes) -> int:
    if byte.isspace():
        return 0
    if byte.isalpha():
        return _LOWER if byte.islower() else _UPPER
    if byte.isdigit():
        return _DIGIT
    return _SYMBOL if byte.isascii() else _BEYOND_ASCII


_BYTE_KINDS = np.array([_byte_kind(bytes([value])) for value in range(256)], np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted word hashes with their ids (``words``), plus ``shapes`` and their word counts.

    ``text_length`` is the total number of words in the training corpus.
    """

    words: Broadcast
    shapes: np.ndarray
    words_per_shape: np.ndarray
    text_length: int

    def __len__(self) -> int:
        return UNKNOWN + 1 + len(self.shapes) + len(self.words.value[0])

    def log_word_shares(self) -> np.ndarray:
        """Return log P(word | id) for each id, uniform over the words that the id represents."""
        words_per_id = np.ones(len(self))
        words_per_id[UNKNOWN] += len(self.words.value[0]) + self.words_per_shape.sum()
        words_per_id[self._shape_ids()] = self.words_per_shape
        return -np.log(words_per_id)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, ...]:
        """Return each token's row index, its id, and the ids of the previous ``order - 1`` tokens.

        Texts with at least one word are wrapped in ``START`` and ``END``. N-grams stop at ``START``.
        """
        row, word_hash, shape = _extract_word_features(texts)
        ids = self._word_ids(word_hash)
        is_oov = ids == UNKNOWN
        ids[is_oov] = look_up(self.shapes, self._shape_ids(), shape[is_oov], UNKNOWN)
        ids[
            positions_in_group(find_equal_runs(row, word_hash)[1])
            >= MAX_CONSECUTIVE_REPEATS
        ] = UNKNOWN

        row_starts, word_counts = find_equal_runs(row)
        boundaries = np.column_stack([row_starts, row_starts + word_counts]).ravel()
        tokens = np.insert(ids, boundaries, np.tile([START, END], len(row_starts)))
        positions = positions_in_group(word_counts + 2)
        context = (np.roll(tokens, lag) * (positions >= lag) for lag in range(1, order))
        return np.repeat(row[row_starts], word_counts + 2), tokens, *context

    def _shape_ids(self) -> np.ndarray:
        return UNKNOWN + 1 + np.arange(len(self.shapes))

    def _word_ids(self, words: np.ndarray) -> np.ndarray:
        hashes, ids = self.words.value
        if not len(hashes):
            return np.full(len(words), UNKNOWN, np.int32)
        # Deduplicate and sort the words first to keep lookups fast on large vocabularies.
        encoded = pa.array(words).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        positions = np.minimum(np.searchsorted(hashes, distinct), len(hashes) - 1)
        distinct_ids = np.where(hashes[positions] == distinct, ids[positions], UNKNOWN)
        return distinct_ids[inverse][encoded.indices.to_numpy()]


def learn_vocabulary(texts: DataFrame) -> Vocabulary:
    """Build a vocabulary of the words repeated in ``texts`` and the shapes of singleton words."""
    counts = stored(
        texts.mapInArrow(_count_words, "word long, shape long, count long")
        .groupBy("word", "shape")
        .agg(F.sum("count").alias("count"))
    )
    # Map singletons to their shapes so that shapes have training examples even in a small corpus.
    shapes = counts.where("count = 1").groupBy("shape").count().toArrow()
    shapes = shapes.sort_by([("count", "descending"), ("shape", "ascending")])
    words = counts.where("count > 1").select("word", "count").toArrow().sort_by("word")
    frequency_order = np.argsort(-words["count"].to_numpy(), kind="stable")
    ids = np.empty(len(words), np.int32)
    ids[frequency_order] = UNKNOWN + 1 + len(shapes) + np.arange(len(words))
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        (words["word"].to_numpy(), ids)
    )
    total_words = sum(int(table["count"].to_numpy().sum()) for table in (words, shapes))
    return Vocabulary(
        broadcast_words,
        shapes["shape"].to_numpy(),
        shapes["count"].to_numpy(),
        total_words,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        _, word_hash, shape = _extract_word_features(block["text"])
        words = pa.table({"word": word_hash, "shape": shape})
        grouped = words.group_by(["word", "shape"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and shape of every word."""
    data, offsets = get_text_buffers(texts)
    row, start, end = find_word_spans(data, offsets)
    kinds = _BYTE_KINDS[data]
    symbols_before = prefix_sums(kinds == _SYMBOL)
    features = (
        kinds[start],
        np.bitwise_or.reduceat(kinds, start),
        np.minimum(symbols_before[end] - symbols_before[start], 3),
        data[end - 1] * (kinds[end - 1] == _SYMBOL),
        np.minimum((end - start) // 4, 6),
    )
    shape = np.zeros(len(start), np.int64)
    for feature in features:
        shape = shape << 8 | feature
    return row, span_hashes(data, start, end).view(np.int64), shape
