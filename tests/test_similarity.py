"""Tests that check fuzzy name matching against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import combinations
from os.path import commonprefix

import pytest

from ledgerfold import jobs
from ledgerfold.operators.similarity import find_similar_pairs
from tests.support import make_df, query, collect_sorted_rows


@cache
def distance(a, b, limit):
    """Return the edit distance if it is at most ``limit``, otherwise a value above ``limit``."""
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b:
        return len(a) + len(b)
    if limit == 0:
        return 1
    return 1 + min(
        distance(x, y, limit - 1) for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def brute_force_similar_pairs(rows, max_edits):
    blocks = defaultdict(list)
    for key, block, name in sorted(rows):
        blocks[block].append((key, name))
    return sorted(
        (key_a, key_b, edits)
        for block in blocks.values()
        for (key_a, a), (key_b, b) in combinations(block, 2)
        if (edits := distance(a, b, max_edits)) <= max_edits
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(2, 1), (2, 20), (2, 1000), (1, 4), (3, 30)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_size(
    spark, max_edits, bucket_size
):
    rng = random.Random(bucket_size)
    alphabet = "ABé\U0001f6d2"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        return name

    base_names = ["".join(rng.choices(alphabet, k=size)) for size in (1, 2, 3, 5, 8)]
    base_names += ["A" * 12, "CORNER CAFE LTD #1"]
    rows = [(n, n % 2, add_typos(rng.choice(base_names))) for n in range(300)]

    names_df = make_df(spark, "id int, block int, name string", *rows)
    pairs_df = find_similar_pairs(names_df, max_edits, bucket_size)

    assert collect_sorted_rows(pairs_df) == brute_force_similar_pairs(rows, max_edits)


def test_similar_party_pairs_match_brute_force(spark, data_dir):
    merchants = query(data_dir, "FROM card_merchants").to_pylist()
    rows = [
        (
            row["party_id"],
            (row["merchant_country_cde"], row["merchant_postal_cde"]),
            re.sub(
                "[a-z]", lambda match: match[0].upper(), row["merchant_nm"] or ""
            ).strip(" "),
        )
        for row in merchants
    ]
    valid_rows = [
        (key, block, name) for key, block, name in rows if name and None not in block
    ]

    assert collect_sorted_rows(
        jobs.similar_party_pairs(spark, data_dir)
    ) == brute_force_similar_pairs(valid_rows, 2)
