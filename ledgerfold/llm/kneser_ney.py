"""Interpolated modified Kneser-Ney model, trained with aggregations and scored with a sharded join.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for
Language Modeling" (1998):

    p(w | h) = (count(hw) - discount(count(hw))) / count(h) + backoff(h) * p(w | h[1:])

The model reduces to one weight per n-gram: the log ratio of its interpolated probability to its
backoff probability, plus its own log backoff weight as the context of the next token. A text's log
probability is then the sum of the weights of its n-grams across all orders, with unseen n-grams
contributing zero. Scoring therefore needs only one join and a sum.

N-grams are sharded by their last two tokens, which co-locates all orders. They are stored as one
array of ids per token position, last token first, and are shuffled as compressed packets. N-grams
with the same context span many shards, so each shard pre-aggregates its counts and shuffles only
the partial sum. This keeps any context from becoming a hot key, regardless of vocabulary size.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

from ledgerfold.llm.blocks import BLOCK_BYTES, find_equal_runs, mix64, iter_text_blocks
from ledgerfold.llm.corpus import ROW_KEY_TYPE, stored, texts_by_key
from ledgerfold.llm.packets import pack_columns, unpacked
from ledgerfold.llm.vocabulary import END, START, Vocabulary, learn_vocabulary
from ledgerfold.operators.frames import union_by_name

ORDER = 3
MAX_ORDER = 4

# Approximate size limits for a task, which joins one model shard with its portion of the text.
NGRAMS_PER_SHARD = 2_000_000
TEXT_BYTES_PER_TASK = 128 << 20

# Each shard emits a partial sum per document, so keep the shard count this low as long as shards
# fit in memory. Larger inputs are handled with more tasks per shard.
MIN_SHARDS = 24

# Number of passes over the texts when joining shards. Each pass releases its shuffle data before
# the next starts, dividing peak disk usage by this factor at the cost of repeated tokenization.
PASSES = 3

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are quantized to multiples of this unit so that sums do not depend on addition order.
_WEIGHT_UNIT = 1e-6

# Multipliers that hash pairs of token ids across shards without overflowing 64 bits.
_SHARD_HASH_MULTIPLIERS = (2_654_435_761, 1_597_334_677)

# Packet kinds: a shard's n-gram counts, the totals for its contexts of one ``length`` as aggregated
# by one ``source`` shard, and the backoff weights of n-grams that are themselves contexts.
_COUNTS, _TOTALS, _BACKOFFS = range(3)
_PACKET_LABELS = ("shard", "kind", "length", "source")
_PACKET_COLUMNS = ", ".join(
    [*(f"{label} long" for label in _PACKET_LABELS), "packet binary"]
)

Discounts = tuple[float, ...]

# The lookup index and weights for a shard's n-grams of one order.
Level = tuple[pd.Index, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained Kneser-Ney language model.

    ``single_tokens`` holds unigram weights and probabilities by token id, and ``packets`` holds the
    materialized higher-order data. ``discounts`` maps each order from 2 up to its discounts.
    """

    vocabulary: Vocabulary
    order: int
    shards: int
    discounts: Mapping[int, Discounts]
    single_tokens: Broadcast
    packets: DataFrame


def train_language_model(
    docs: DataFrame, order: int = ORDER, ngrams_per_shard: int = NGRAMS_PER_SHARD
) -> LanguageModel:
    """Train a model on all words in ``docs``. A corpus with no words yields a uniform model."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}")
    texts = texts_by_key(docs).select("text")
    vocabulary = learn_vocabulary(texts)
    shards = max(
        vocabulary.text_length * (order - 1) // ngrams_per_shard + 1, MIN_SHARDS
    )
    counts = stored(
        texts.mapInArrow(
            partial(_count_ngrams, vocabulary, order, shards), _PACKET_COLUMNS
        )
        .groupBy("shard")
        .applyInArrow(_merge_counts, _PACKET_COLUMNS)
    )
    token_counts, discounts = _collect_counts_and_discounts(
        counts, len(vocabulary), order
    )
    contexts = stored(
        counts.mapInArrow(partial(_context_sums, shards), _PACKET_COLUMNS)
        .groupBy("shard", "length")
        .applyInArrow(
            lambda partial_sums: _context_totals(discounts, partial_sums),
            _PACKET_COLUMNS,
        )
    )

    probabilities = _token_probabilities(token_counts)
    weights = _quantize_log_weights(
        np.log(probabilities) + vocabulary.log_word_shares()
    )
    weights[:END] = 0
    is_unigram_backoff = (col("kind") == _BACKOFFS) & (col("length") == 1)
    for (packet,) in contexts.where(is_unigram_backoff).select("packet").collect():
        tokens, backoff_costs = unpacked(packet)
        weights[tokens] -= backoff_costs
    single_tokens = docs.sparkSession.sparkContext.broadcast((weights, probabilities))
    packets = counts.union(contexts.where(~is_unigram_backoff))
    return LanguageModel(vocabulary, order, shards, discounts, single_tokens, packets)


def log_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Return the row ``key`` and ``log_perplexity`` of each document with at least one word.

    The join is salted: each shard's input is split into enough pieces to keep tasks small.
    """
    texts, shards = texts_by_key(docs), model.shards
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_salts = text_bytes // (shards * text_bytes_per_task) + 1

    passes = [range(offset, shards, PASSES) for offset in range(PASSES)]
    scores = union_by_name(
        [
            stored(_score_shards(texts, model, shard_range, num_salts))
            for shard_range in passes
        ]
    )
    mean_weight = F.sum("weight") / F.sum("tokens")
    return scores.groupBy("key").agg(
        (-_WEIGHT_UNIT * mean_weight).alias("log_perplexity")
    )


def _score_shards(
    texts: DataFrame, model: LanguageModel, shards: range, num_salts: int
) -> DataFrame:
    """Sum ``weight`` and ``tokens`` per ``key`` over the given shards.

    ``shards.stop`` must be the model's total shard count.
    """
    text_packets = texts.mapInArrow(
        partial(_pack_ngrams, model.vocabulary, model.order, shards),
        f"shard long, keys array<{ROW_KEY_TYPE}>, starts array<long>, grams binary",
    ).withColumn("piece", spark_partition_id() % num_salts)
    model_packets = model.packets.where(col("shard") % shards.step == shards.start)
    replicas = model_packets.withColumn(
        "piece", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return (
        text_packets.groupBy("shard", "piece")
        .cogroup(replicas.groupBy("shard", "piece"))
        .applyInArrow(
            partial(_score_packets, model.single_tokens, model.discounts, model.shards),
            f"key {ROW_KEY_TYPE}, weight long, tokens long",
        )
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"), F.sum("tokens").alias("tokens"))
    )


def modified_discounts(count_of_counts: Mapping[int, int]) -> Discounts:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _shard_ids(ngrams: Sequence[np.ndarray], shards: int) -> np.ndarray:
    hashes = sum(
        ids.astype(np.int64) * factor
        for ids, factor in zip(ngrams, _SHARD_HASH_MULTIPLIERS, strict=False)
    )
    return ((hashes >> 20) % shards).astype(np.min_scalar_type(shards))


def _partition_ngrams(
    ngrams: np.ndarray, values: np.ndarray, shards: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each non-empty shard's id and a packet of its n-grams and values, in input order."""
    shard_ids = _shard_ids(ngrams, shards)
    sort_order = np.argsort(shard_ids, kind="stable")
    for start, count in zip(*find_equal_runs(shard_ids[sort_order]), strict=True):
        indices = sort_order[start : start + count]
        yield int(shard_ids[indices[0]]), pack_columns(
            [column[indices] for column in (*ngrams, *values)]
        )


def _packet_table(rows: Sequence[tuple[int, int, int, int, bytes]]) -> pa.Table:
    schema = pa.schema(
        dict.fromkeys(_PACKET_LABELS, pa.int64()) | {"packet": pa.binary()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that reconstruct the input."""
    inverse = ngrams[0]
    for ids in ngrams[1:] if len(ngrams) > 1 else ngrams:
        keys, inverse = np.unique(inverse << 32 | ids, return_inverse=True)
    distinct = np.empty((len(ngrams), len(keys)), np.int64)
    distinct[:, inverse] = ngrams
    return distinct, inverse


def _sum_by_group(group_ids: np.ndarray, *values: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group_ids, column) for column in values], np.int64)


def _count_ngrams(
    vocabulary: Vocabulary, order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        ngrams = np.array(vocabulary.ngrams(block["text"], order)[1:], np.int64)
        ngrams, inverse = _unique_ngrams(ngrams[:, ngrams[0] != START])
        packets = _partition_ngrams(ngrams, np.bincount(inverse)[None], shards)
        rows = [(shard, _COUNTS, order, shard, packet) for shard, packet in packets]
        yield from _packet_table(rows).to_batches()


def _merge_counts(packets: pa.Table) -> pa.Table:
    table = np.hstack([unpacked(packet.as_py()) for packet in packets["packet"]])
    ngrams, inverse = _unique_ngrams(table[:-1])
    labels = (packets[label][0].as_py() for label in _PACKET_LABELS)
    return _packet_table(
        [(*labels, pack_columns([*ngrams, *_sum_by_group(inverse, table[-1])]))]
    )


def _adjusted_counts(packet: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a shard's n-grams and adjusted counts for each order, starting with unigrams.

    Highest-order n-grams and those that start a text use raw counts. All others use continuation
    counts (the number of distinct preceding tokens). Unigram counts are partial within a shard.
    """
    table = unpacked(packet)
    ngrams, counts, tables = table[:-1], table[-1], []
    while len(ngrams) > 1:
        is_full_length = ngrams[-1] > 0
        tables.insert(0, (ngrams[:, is_full_length], counts[is_full_length]))
        ngrams, inverse = _unique_ngrams(ngrams[:-1])
        (counts,) = _sum_by_group(inverse, np.where(is_full_length, 1, counts))
    return [(ngrams, counts), *tables]


def _collect_counts_and_discounts(
    counts: DataFrame, vocab_size: int, order: int
) -> tuple[np.ndarray, dict[int, Discounts]]:
    """Collect unigram counts and estimate the discounts for each order from 2 up."""
    stats = (
        counts.mapInArrow(_compute_shard_stats, "length long, value long, count long")
        .groupBy("length", "value")
        .agg(F.sum("count"))
        .toArrow()
    )
    lengths, values, totals = (column.to_numpy() for column in stats.columns)
    token_counts = np.zeros(vocab_size, np.int64)
    token_counts[values[lengths == 1]] = totals[lengths == 1]
    return token_counts, {
        n: modified_discounts(
            dict(zip(values[lengths == n], totals[lengths == n], strict=True))
        )
        for n in range(2, order + 1)
    }


def _compute_shard_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each shard's unigram counts and its count-of-counts (1 to 4) for higher orders."""
    for packet in (packet for batch in batches for packet in batch["packet"]):
        (tokens, token_counts), *higher_orders = _adjusted_counts(packet.as_py())
        count_of_counts = (
            np.unique(counts[counts <= 4], return_counts=True)
            for _, counts in higher_orders
        )
        for length, (values, totals) in enumerate(
            [(tokens[0], token_counts), *count_of_counts], 1
        ):
            lengths = np.full(len(values), length)
            yield pa.record_batch({"length": lengths, "value": values, "count": totals})


def _count_bucket_masks(counts: np.ndarray) -> list[np.ndarray]:
    return [counts == 1, counts == 2, counts > 2]


def _discount_mass(buckets: Sequence[np.ndarray], discounts: Discounts) -> np.ndarray:
    return sum(
        bucket * discount for bucket, discount in zip(buckets, discounts, strict=True)
    )


def _token_probabilities(counts: np.ndarray) -> np.ndarray:
    uniform = 1 / (len(counts) - END)
    if not counts.any():
        return np.full(len(counts), uniform)
    discounts = modified_discounts(dict(enumerate(np.bincount(counts[counts <= 4]))))
    discount_mass = _discount_mass(_count_bucket_masks(counts), discounts)
    return (counts - discount_mass + discount_mass.sum() * uniform) / counts.sum()


def _context_sums(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each context within a shard and route the partial sums to the context's shard.

    The sums are the context's total count and its number of n-grams in each count bucket.
    """
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        for ngrams, counts in _adjusted_counts(row["packet"])[1:]:
            contexts, inverse = _unique_ngrams(ngrams[1:])
            packets = _partition_ngrams(
                contexts,
                _sum_by_group(inverse, counts, *_count_bucket_masks(counts)),
                shards,
            )
            rows = [
                (target, _TOTALS, len(contexts), row["shard"], packet)
                for target, packet in packets
            ]
            yield from _packet_table(rows).to_batches()


def _context_totals(
    discounts: Mapping[int, Discounts], partial_sums: pa.Table
) -> pa.Table:
    """Compute a shard's context backoffs and, for each source shard, the totals of its contexts."""
    shard = partial_sums["shard"][0].as_py()
    length = partial_sums["length"][0].as_py()
    parts = [unpacked(packet.as_py()) for packet in partial_sums["packet"]]
    contexts, inverse = _unique_ngrams(np.hstack([part[:length] for part in parts]))
    totals = _sum_by_group(inverse, *np.hstack([part[length:] for part in parts]))
    backoff_costs = _quantize_log_weights(
        np.log(totals[0] / _discount_mass(totals[1:], discounts[length + 1]))
    )
    rows = [(shard, _BACKOFFS, length, shard, pack_columns([*contexts, backoff_costs]))]
    indices_by_source = np.split(
        inverse, np.cumsum([part.shape[1] for part in parts])[:-1]
    )
    for source, indices in zip(
        partial_sums["source"].to_pylist(), indices_by_source, strict=True
    ):
        rows.append(
            (
                source,
                _TOTALS,
                length,
                shard,
                pack_columns([total[indices] for total in totals]),
            )
        )
    return _packet_table(rows)


def _quantize_log_weights(log_weights: np.ndarray) -> np.ndarray:
    return np.rint(log_weights / _WEIGHT_UNIT).astype(np.int64)


def _pack_ngrams(
    vocabulary: Vocabulary, order: int, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack n-grams into one packet per block and shard, with row keys and their start offsets."""
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        row_ids, *ngrams = vocabulary.ngrams(block["text"], order)
        shard_ids = _shard_ids(ngrams, shards.stop)
        selected = np.flatnonzero(shard_ids % shards.step == shards.start)
        if not len(selected):
            continue
        sort_order = selected[np.argsort(shard_ids[selected], kind="stable")]
        shard_ids = shard_ids[sort_order].astype(np.int64)
        row_ids = row_ids[sort_order]
        ngrams = np.array([ids[sort_order] for ids in ngrams])
        packet_starts, _ = find_equal_runs(shard_ids)
        row_starts, _ = find_equal_runs(shard_ids, row_ids)
        list_offsets = np.append(
            np.searchsorted(row_starts, packet_starts), len(row_starts)
        )
        starts = row_starts - np.repeat(packet_starts, np.diff(list_offsets))
        yield pa.record_batch(
            {
                "shard": shard_ids[packet_starts],
                "keys": pa.ListArray.from_arrays(
                    list_offsets, block["key"].take(row_ids[row_starts])
                ),
                "starts": pa.ListArray.from_arrays(list_offsets, starts),
                "grams": [
                    pack_columns(chunk)
                    for chunk in np.hsplit(ngrams, packet_starts[1:])
                ],
            }
        )


def _ngram_keys(suffix_indices: np.ndarray, first_tokens: np.ndarray) -> np.ndarray:
    """Encode each pair as a unique key, mixed bijectively to distribute well in a hash table."""
    return mix64(suffix_indices.astype(np.int64) << 32 | first_tokens)


def _lookup_suffix_indices(
    levels: Sequence[Level], ngrams: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each n-gram's last token id and the indices of its longer suffixes in ``levels``.

    An n-gram is keyed by its first token and the index of the remaining suffix. Unseen n-grams get
    index -1, which has zero weight and is not part of any stored key.
    """
    indices = [ngrams[0]]
    for (key_index, _), first_tokens in zip(levels, ngrams[1:], strict=False):
        indices.append(key_index.get_indexer(_ngram_keys(indices[-1], first_tokens)))
    return indices


def _estimate_shard_levels(
    shard: pa.Table,
    shards: int,
    probabilities: np.ndarray,
    discounts: Mapping[int, Discounts],
) -> list[Level]:
    """Build one shard's levels for orders 2 and up from the unigram ``probabilities``."""
    rows = shard.sort_by("source").to_pylist()

    def get_packets(kind: int, length: int) -> list[bytes]:
        return [
            row["packet"]
            for row in rows
            if (row["kind"], row["length"]) == (kind, length)
        ]

    levels = []
    count_packets = get_packets(_COUNTS, max(discounts))
    for ngrams, counts in _adjusted_counts(*count_packets)[1:] if count_packets else []:
        if not len(counts):
            break
        length = len(ngrams)
        contexts, context_indices = _unique_ngrams(ngrams[1:])
        # Totals arrive in the order in which the contexts were partitioned, so remap the indices.
        context_indices = np.argsort(
            np.argsort(_shard_ids(contexts, shards), kind="stable")
        )[context_indices]
        totals, *buckets = np.hstack(
            [unpacked(packet) for packet in get_packets(_TOTALS, length - 1)]
        )
        suffix_indices = _lookup_suffix_indices(levels, ngrams[:-1])[-1]
        backoff_mass = (
            _discount_mass(buckets, discounts[length])[context_indices]
            * probabilities[suffix_indices]
        )
        interpolated = (
            counts
            - _discount_mass(_count_bucket_masks(counts), discounts[length])
            + backoff_mass
        )
        probabilities = interpolated / totals[context_indices]
        weights = np.append(
            _quantize_log_weights(np.log(interpolated / backoff_mass)), 0
        )
        levels.append((pd.Index(_ngram_keys(suffix_indices, ngrams[-1])), weights))
        for *backoff_contexts, backoff_costs in map(
            unpacked, get_packets(_BACKOFFS, length)
        ):
            weights[
                _lookup_suffix_indices(levels, backoff_contexts)[-1]
            ] -= backoff_costs
    return levels


def _score_packets(
    single_tokens: Broadcast,
    discounts: Mapping[int, Discounts],
    shards: int,
    packets: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    """Return the total ``weight`` and number of predicted ``tokens`` per key in each packet."""
    token_weights, probabilities = single_tokens.value
    levels = _estimate_shard_levels(shard, shards, probabilities, discounts)
    weights_by_order = [token_weights, *(weights for _, weights in levels)]
    totals, token_counts = [], []
    for packet, starts in zip(packets["grams"], packets["starts"], strict=True):
        ngrams, starts = unpacked(packet.as_py()), starts.values.to_numpy()
        scores = sum(
            weights[idx]
            for weights, idx in zip(
                weights_by_order, _lookup_suffix_indices(levels, ngrams), strict=True
            )
        )
        totals.append(np.add.reduceat(scores, starts))
        token_counts.append(np.add.reduceat(ngrams[0] != START, starts, dtype=np.int64))
    keys = [chunk.flatten() for chunk in packets["keys"].chunks]
    return pa.table(
        {
            "key": pa.chunked_array(keys, packets["keys"].type.value_type),
            "weight": pa.chunked_array(totals, pa.int64()),
            "tokens": pa.chunked_array(token_counts, pa.int64()),
        }
    ).combine_chunks()
