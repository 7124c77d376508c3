"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
import unicodedata
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ledgerfold.llm.bpe_model import merge_symbols, read_bpe_model
from ledgerfold.llm.queries import default_tokenizer_file, token_report
from ledgerfold.llm.tokens import decode_tokens, encode_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    make_documents,
    collect_sorted_by_id,
    sample_texts,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(1)
    unicode_3_2_category = unicodedata.ucd_3_2_0.category
    characters = [c for c in map(chr, range(0x3400)) if unicode_3_2_category(c) != "Cn"]
    fragments = [
        *" \n\t'sSΣ1.",
        "'LL",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "<|startoftext|>",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(characters + fragments * 400, k=80)) for _ in range(400)),
        "".join(rng.choices("abcdefgh", k=100_000)),
    ]


@pytest.fixture(scope="module")
def byte_level_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_matches_reference_tokenizer(spark, sample_dir, tmp_path, awkward_texts):
    texts = [*sample_texts(sample_dir)[:300], *awkward_texts]
    reference = Tokenizer.from_file(default_tokenizer_file())

    rows = collect_sorted_by_id(
        token_report(spark, write_documents_table(spark, tmp_path, texts))
    )

    for text, row in zip(texts, rows, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == digest(" ".join(map(str, ids)))
        assert row["decoded_sha256"] == digest(
            reference.decode(ids, skip_special_tokens=False)
        )


def test_byte_level_model_round_trips_all_texts(spark, awkward_texts, byte_level_file):
    reference = Tokenizer.from_file(byte_level_file)
    texts = [text or "" for text in awkward_texts]

    encoded = encode_texts(make_documents(spark, awkward_texts), byte_level_file)
    decoded = decode_tokens(encoded, byte_level_file)

    assert [row["token_ids"] for row in collect_sorted_by_id(encoded)] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row["decoded"] for row in collect_sorted_by_id(decoded)] == texts


def test_decoding_skips_invalid_token_ids(spark, byte_level_file):
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, [127])]
    encoded = make_df(spark, "doc_id long, token_ids array<int>", *rows)

    decoded = decode_tokens(encoded, byte_level_file)

    assert [row["decoded"] for row in collect_sorted_by_id(decoded)] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_entries():
    assert merge_symbols([1, 1, 1], {(1, 1): (0, 2)}) == [2, 1]
    assert merge_symbols([1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5)}) == [1, 5]
    assert merge_symbols(
        [1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5), (1, 5): (2, 6)}
    ) == [6]


def test_rejects_model_with_unsupported_features(tmp_path, byte_level_file):
    config = json.loads(Path(byte_level_file).read_text(encoding="utf-8"))
    modified_file = tmp_path / "changed.json"
    modified_file.write_text(
        json.dumps({**config, "normalizer": {"type": "StripAccents"}})
    )

    with pytest.raises(ValueError, match="normalizer"):
        read_bpe_model(modified_file)
