"""Encode texts to token ids with a byte-level BPE model, and decode ids to texts.

The model's size is fixed by its file, so it is broadcast. Rows are independent, so there is no
shuffle. Output matches the tokenizers library, except for recently added characters on which its
Unicode tables differ from Python's.
"""

from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from ledgerfold.llm.blocks import (
    BLOCK_BYTES,
    prefix_sums,
    slice_by_size,
    iter_text_blocks,
)
from ledgerfold.llm.bpe_model import BpeModel, merge_symbols, read_bpe_model
from ledgerfold.llm.corpus import doc_id, texts_by_id

# Limits for the per-task token id cache: number of entries, and word length in characters.
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32


def encode_texts(
    docs: DataFrame, tokenizer_file: str | Path, decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, plus the round-trip text if ``decoded``.

    Special tokens are never added, but those present in the text map to their ids. Null or empty
    text has no tokens. Texts and words are never truncated, and duplicate rows are encoded
    independently. Empty input returns no rows, and other columns are ignored.
    """
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decoded else ""
    )
    model = _broadcast_model(docs, tokenizer_file)
    return texts_by_id(docs).mapInArrow(partial(_encode_blocks, model, decoded), schema)


def decode_tokens(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` and the text ``decoded`` from its ``token_ids``.

    Token strings are concatenated, or joined with spaces if the file specifies no decoder.
    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    token_ids = coalesce(array_compact("token_ids"), F.array()).cast("array<long>")
    return encoded_df.select(doc_id(), token_ids.alias("token_ids")).mapInArrow(
        partial(_decode_blocks, _broadcast_model(encoded_df, tokenizer_file)),
        "doc_id long, decoded string",
    )


def _broadcast_model(df: DataFrame, tokenizer_file: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(read_bpe_model(tokenizer_file)))


class _WordIdCache(dict):
    """Cache of packed token ids by word. BPE merges are applied on a cache miss."""

    def __init__(self, model: BpeModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        model, data = self.model, word.encode()
        symbols = list(map(model.byte_ids.__getitem__, data))
        symbols[-1] = model.last_byte_ids[data[-1]]
        ids = array("i", merge_symbols(symbols, model.merges)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class _Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, broadcast_model: Broadcast) -> None:
        self.model = BpeModel(**broadcast_model.value)
        special_tokens = sorted(self.model.special_ids, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self.word_pattern = regex.compile(self.model.word_pattern)
        self.word_ids = _WordIdCache(self.model)
        self.spellings = pa.array(self.model.spellings, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = (
            data.decode(errors="replace")
            for data in texts.cast(pa.binary()).to_pylist()
        )
        packed = [b"".join(self._packed_ids(text)) for text in strings]
        offsets = prefix_sums(np.array([len(ids) // 4 for ids in packed]))
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _packed_ids(self, text: str) -> Iterator[bytes]:
        for position, part in enumerate(self.special_pattern.split(text)):
            if position % 2:
                yield array("i", [self.model.special_ids[part]]).tobytes()
                continue
            for normalize in self.model.normalizers:
                part = normalize(part)
            yield b"".join(
                map(self.word_ids.__getitem__, self.word_pattern.findall(part))
            )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().to_numpy()
        is_known = (ids >= 0) & (ids < len(self.spellings))
        offsets = prefix_sums(is_known)[
            prefix_sums(token_ids.value_lengths().to_numpy())
        ]
        token_bytes = pa.ListArray.from_arrays(
            offsets, self.spellings.take(ids[is_known])
        )
        joined = pc.binary_join(
            token_bytes, pa.scalar(self.model.separator)
        ).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())


def _encode_blocks(
    model: Broadcast, decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _Codec(model)
    for block in iter_text_blocks(batches):
        columns = {"doc_id": block["doc_id"], "token_ids": codec.encode(block["text"])}
        if decoded:
            columns["decoded"] = codec.decode(columns["token_ids"])
        yield pa.record_batch(columns)


def _decode_blocks(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _Codec(model)
    for batch in batches:
        for row_slice in slice_by_size(
            batch["token_ids"].value_lengths().to_numpy(), BLOCK_BYTES
        ):
            decoded = codec.decode(batch["token_ids"][row_slice])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
            )
