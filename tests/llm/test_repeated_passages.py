"""Test repeated passage detection against brute-force window and substring counts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import corpus
from ledgerfold.llm.blocks import get_text_buffers, group_indices, positions_in_group
from ledgerfold.llm.queries import repeated_passage_report
from ledgerfold.llm.repeated_passages import (
    cut_repeated_passages,
    find_repeat_groups,
    remove_repeated_passages,
)
from ledgerfold.llm.suffix_array import maximal_repeats, build_suffix_array
from ledgerfold.operators import skew
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    sample_texts,
)
from tests.support import (
    FIXED_SHUFFLE_SETTINGS,
    make_df,
    session_settings,
    collect_sorted_rows,
)


def brute_force_remove_repeats(texts, length):
    """Yield the encoded bytes, removed byte ranges and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        ranges = [match.span() for match in re.finditer(b"\1+", mask)]
        yield data, ranges, bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    texts = [
        *sample_texts(sample_dir)[:400],
        *EDGE_CASE_TEXTS,
        *(f"{sep}{passage[:199]}{sep}{passage[300:500]}{sep}" for sep in "<>"),
        # The first two texts match a window of the third only when concatenated.
        *(passage[600:750], passage[750:900], passage[600:900]),
        *("q" * 200, "r" * 201, "é" * 100 + "ü", "ö" + "é" * 100 + "ä"),
        *(long_text, long_text[65_400:65_700]),
    ]

    rows = collect_sorted_by_id(
        repeated_passage_report(spark, write_documents_table(spark, tmp_path, texts))
    )

    assert [tuple(row.values())[1:] for row in rows] == [
        (
            len(data),
            len(data) - len(kept_bytes),
            len(ranges),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for data, ranges, kept_bytes in brute_force_remove_repeats(texts, 200)
    ]


def test_splitting_skewed_shards_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2)
    rng = random.Random(1)
    shared_text = generate_text(1, 20)
    texts = [
        generate_text(n, 8)
        + shared_text[rng.randrange(60) : rng.randrange(60, 120)]
        + generate_text(-n - 1, 3)
        for n in range(10, 150)
    ]
    texts += texts[:5] + ["".join(rng.choices("aaaaaab", k=300)) for _ in range(10)]

    with session_settings(spark, FIXED_SHUFFLE_SETTINGS):
        rows = collect_sorted_by_id(
            remove_repeated_passages(make_documents(spark, texts), 40, shard_pieces=3)
        )

    assert [
        ([tuple(r.values()) for r in row["removed"]], row["kept_bytes"]) for row in rows
    ] == [
        (ranges, kept_bytes)
        for _, ranges, kept_bytes in brute_force_remove_repeats(texts, 40)
    ]


def test_rows_with_duplicate_ids_are_treated_as_separate_documents(spark):
    duplicate_text = generate_text(1)
    unique_text = generate_text(2)
    docs = make_df(
        spark,
        "doc_id long, text string",
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
    )

    deduplicated = remove_repeated_passages(docs).select("kept_bytes")

    assert collect_sorted_rows(deduplicated) == [
        (b"",),
        (b"",),
        (unique_text.encode(),),
    ]


def test_repeat_groups_include_full_length_and_all_occurrences(spark):
    long_text = generate_text(1, 400)
    short_text = generate_text(2, 50)
    texts = [
        f"<{long_text}>",
        f"[[{long_text}]",
        long_text,
        f"({short_text})({short_text}]",
        "unrelated " + generate_text(3),
    ]

    groups = defaultdict(set)
    for row in find_repeat_groups(make_documents(spark, texts)).collect():
        groups[row.group_id, row.length, row.n_occurrences].add((row.doc_id, row.start))

    assert {key[1:]: occurrences for key, occurrences in groups.items()} == {
        (len(long_text), 3): {(0, 1), (1, 2), (2, 0)},
        (len(short_text) + 1, 2): {(3, 0), (3, len(short_text) + 2)},
    }


@settings(deadline=None)
@given(
    strings=st.lists(st.text("ab\0", min_size=1, max_size=14), min_size=1, max_size=4),
    min_length=st.integers(1, 3),
)
def test_maximal_repeats_match_brute_force(strings, min_length):
    substring_index = defaultdict(set)
    for string_id, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                substring_index[string[start:end]].add((string_id, start))

    def neighbors_differ(occurrences, offset):
        neighbors = [(n, start + offset) for n, start in occurrences]
        return (
            len(
                {strings[n][i] if 0 <= i < len(strings[n]) else n for n, i in neighbors}
            )
            > 1
        )

    data, offsets = get_text_buffers(pa.array(strings))
    lengths = np.diff(offsets)
    suffixes = build_suffix_array(
        data, offsets, group_indices(lengths), positions_in_group(lengths)
    )
    suffix_positions = list(
        zip(suffixes.string.tolist(), suffixes.start.tolist(), strict=True)
    )

    assert sorted(
        (length, sorted(suffix_positions[first:stop]))
        for first, stop, length in maximal_repeats(suffixes, min_length)
    ) == sorted(
        (len(repeat), sorted(occurrences))
        for repeat, occurrences in substring_index.items()
        if neighbors_differ(occurrences, -1)
        and neighbors_differ(occurrences, len(repeat))
    )


def test_cut_removes_every_character_overlapping_a_repeat(spark):
    rng, width = random.Random(3), 16
    # These characters share leading or trailing bytes, so repeats start and end mid-character.
    alphabet = "aéè©漢漣\U0001f600\U0001f601\U0002f600"
    texts = ["".join(rng.choices(alphabet, k=count)) for count in range(70)]
    encoded = [text.encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )

    def strip_repeats(text):
        data = text.encode()
        byte_to_char = [
            char_index for char_index, char in enumerate(text) for _ in char.encode()
        ]
        starts = (i for i in range(len(data)) if counts[data[i : i + width]] > 1)
        removed = {
            char_index for i in starts for char_index in byte_to_char[i : i + width]
        }
        return "".join(
            char for char_index, char in enumerate(text) if char_index not in removed
        )

    rows = collect_sorted_by_id(
        cut_repeated_passages(make_documents(spark, [*texts, None]), width)
    )

    assert (
        [row["text"] for row in rows]
        == [*map(strip_repeats, texts), None]
        != [*texts, None]
    )
