"""Load a byte-level BPE model from a ``tokenizer.json`` file and apply its merges to a word."""

import json
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import regex

# Default split pattern of the byte-level pre-tokenizer, used unless the file defines its own.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Unsupported options that would change the encoded output.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class BpeModel:
    """Model data for encoding and decoding, held as plain values that can be broadcast."""

    normalizers: list[Callable[[str], str]]
    word_pattern: str
    special_ids: dict[str, int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    spellings: list[bytes]
    separator: bytes


def read_bpe_model(path: str | Path) -> BpeModel:
    """Read a Hugging Face tokenizers file. Raise ValueError if it uses unsupported features."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added = config["added_tokens"]
    decoder = config["decoder"]
    _require_supported(
        model["type"] == "BPE" and not any(map(model.get, _MODEL_OPTIONS)), "model"
    )
    _require_supported(
        not any(token[name] for token in added for name in _ADDED_TOKEN_OPTIONS),
        "token",
    )
    _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")

    vocab = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added}
    tokens = {token_id: token for token, token_id in {**vocab, **special_ids}.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    byte_chars = _bytes_to_unicode()
    byte_decoder = str.maketrans(
        "".join(byte_chars), bytes(range(256)).decode("latin-1")
    )
    word_pattern = _word_pattern(config["pre_tokenizer"])

    def token_to_bytes(token: str) -> bytes:
        is_literal = decoder is None or token in special_ids
        return (
            token.encode()
            if is_literal
            else token.translate(byte_decoder).encode("latin-1")
        )

    return BpeModel(
        normalizers=list(_build_normalizers(config["normalizer"], word_pattern)),
        word_pattern=word_pattern,
        special_ids=special_ids,
        byte_ids=[vocab[char] for char in byte_chars],
        last_byte_ids=[
            vocab[char + (model["end_of_word_suffix"] or "")] for char in byte_chars
        ],
        merges={
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        },
        spellings=[
            token_to_bytes(tokens.get(token_id, ""))
            for token_id in range(max(tokens) + 1)
        ],
        separator=b" " if decoder is None else b"",
    )


def merge_symbols(
    symbols: list[int | None], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, which map a pair to its rank and merged id, lowest rank and leftmost first.

    Symbols form a doubly linked list, and candidate merges are kept in a min-heap. Entries made
    stale by an adjacent merge stay in the heap and are skipped when popped (lazy deletion).
    A word of n bytes takes O(n log n) time. ``symbols`` is mutated and should not be reused.
    """
    count = len(symbols)
    # One sentinel terminates both ends of the list, since it is also at index -1.
    symbols.append(None)
    next_index = list(range(1, count + 2))
    prev_index = list(range(-1, count))
    get_merge = merges.get
    heap = [
        (merge[0], left, merge)
        for left, merge in enumerate(
            map(get_merge, zip(symbols, symbols[1:], strict=False))
        )
        if merge
    ]
    heapify(heap)
    while heap:
        _, left, merge = heappop(heap)
        right = next_index[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        merged_id = symbols[left] = merge[1]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if merge := get_merge((symbols[before], merged_id)):
            heappush(heap, (merge[0], before, merge))
        if merge := get_merge((merged_id, symbols[after])):
            heappush(heap, (merge[0], left, merge))
    return [symbol for symbol in symbols if symbol is not None]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _build_normalizers(
    config: dict | None, word_pattern: str
) -> Iterator[Callable[[str], str]]:
    match config:
        case None:
            return
        case {"type": "Sequence", "normalizers": steps}:
            for step in steps:
                yield from _build_normalizers(step, word_pattern)
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            yield partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a capital sigma must never become a final sigma.
            yield partial(regex.compile("Σ").sub, "σ")
            yield str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Collapsing whitespace is a no-op if the word pattern already discards all of it.
            if any(
                map(str.isspace, "".join(regex.findall(word_pattern, "a  b\n1 .\t")))
            ):
                yield partial(regex.compile(r"\s+").sub, " ")
        case _:
            _require_supported(False, "normalizer")


def _word_pattern(config: dict | None) -> str:
    match config:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_WORDS
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError("The tokenizer file has an unsupported kind of pre-tokenizer")


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"The tokenizer file has an unsupported kind of {component}")
