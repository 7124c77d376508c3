"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import json

from ledgerfold.llm.decontamination import drop_contaminated, find_contamination
from ledgerfold.llm.queries import contamination_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import make_df, query, collect_rows, collect_values

QUESTION = (
    "{} walks {} to the market and buys {} apples there. Then {} gives {} of them to {}, who walks"
    " back home with {}. How many apples are left in the basket?"
)
ORIGINAL = ("Ann", "5 km", "12", "she", "4", "Ben", "Ann")
ITEMS = [
    (1, QUESTION.format(*ORIGINAL)),
    (1, QUESTION.format(*ORIGINAL)),
    (2, "Which river flows through both capitals?"),
    (3, "too short"),
    (4, None),
    (5, "小明有五个苹果，他给了小红两个，还剩下几个苹果？"),
]


def make_benchmark(spark):
    return make_df(spark, "item_id long, text string", *ITEMS)


def test_detects_verbatim_and_reparameterised_items_without_false_positives(spark):
    original = QUESTION.format(*ORIGINAL)
    values = "Raj Patel", "2.5miles", "1,200", "he", "twenty-one", "Li", "Raj Patel"
    reparameterised = QUESTION.format(*values)
    expected = {
        original: [(1, False)],
        original.upper().replace(" ", "!!\n"): [(1, False)],
        original.lower()[:90]: [(1, False)],
        original.replace("there", "over there"): [(1, False)],
        reparameterised: [(1, True)],
        QUESTION.format("Ben", "7 m", "9", "he", "2", "Ann", "Ben"): [(1, True)],
        f"{reparameterised} {ITEMS[2][1]}": [(1, True), (2, False)],
        f"题目：{ITEMS[5][1]}": [(5, False)],
        original[:45]: [],
        "too short": [],
    }
    docs = make_documents(
        spark,
        [
            f"{generate_text(n)} {text} {generate_text(-n)}"
            for n, text in enumerate(expected)
        ],
    )

    rows = collect_sorted_by_id(find_contamination(docs, make_benchmark(spark)))

    actual = [
        [(m["item_id"], m["is_reparameterised"]) for m in row["matches"]]
        for row in rows
    ]
    assert dict(zip(expected, actual, strict=True)) == expected
    assert rows[4]["matches"][0]["coverage"] == 1


def test_template_with_inconsistent_slot_values_does_not_match(spark):
    template = (
        "{} has {} hats and {} has {} caps, so {} gives all {} hats to {} for the caps"
    )
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        (1, template.format(*"Ann 3 Ben 4 Ann 3 Ben".split())),
    )
    slot_values = [
        "Cy 8 Di 9 Cy 8 Di",
        "Cy 8 Di 9 Ed 8 Di",
        "Cy 8 Di 9 Cy 7 Di",
        "Cy 8 Cy 9 Cy 8 Cy",
    ]
    docs = make_documents(
        spark,
        [template.format(*values.split()) for values in slot_values] + EDGE_CASE_TEXTS,
    )

    retained_ids = sorted(
        collect_values(drop_contaminated(docs, benchmark_df), "doc_id")
    )

    assert retained_ids == list(range(1, docs.count()))


def test_detects_mostly_numeric_items_with_different_values(spark):
    mean_template = "Find the mean of {}, {}, {}, {}, {}, {} and {}"
    max_template = "Find the largest of " + ", ".join(["{}"] * 12)
    originals = (1, mean_template.format(12, 15, 18, 21, 24, 30, 33)), (
        2,
        max_template.format(*range(12)),
    )
    expected = {
        mean_template.format(*range(7)): [(1, 1.0, True)],
        max_template.format(*range(50, 62)): [(2, 1.0, True)],
        originals[0][1]: [(1, 1.0, False)],
        "Find the mean of 1, 2, 3, 4, 5 or else of 1, 2, 3, 4, 5, 6 and 7": [],
        ", ".join(map(str, range(100, 200))): [],
    }
    docs = make_documents(
        spark,
        [
            f"{generate_text(n)} {text} {generate_text(-n)}"
            for n, text in enumerate(expected)
        ],
    )
    benchmark_df = make_df(spark, "item_id long, text string", *originals)

    rows = collect_sorted_by_id(find_contamination(docs, benchmark_df))

    actual = [[tuple(match.values()) for match in row["matches"]] for row in rows]
    assert dict(zip(expected, actual, strict=True)) == expected


def test_report_matches_brute_force_search(spark, sample_dir):
    normalized_text_sql = r"regexp_replace(lower(text), '[^\pL]+', ' ', 'g')"
    reference_sql = f"""
        SELECT doc_id, item_id
        FROM (SELECT doc_id, {normalized_text_sql} AS whole FROM documents)
        JOIN (SELECT item_id, trim({normalized_text_sql}) AS part FROM benchmark) ON contains(whole, part)
    """

    rows = collect_sorted_by_id(contamination_report(spark, sample_dir))

    actual = {
        (row["doc_id"], m["item_id"])
        for row in rows
        for m in json.loads(row["matches"])
    }
    assert actual == set(collect_rows(query(sample_dir, reference_sql))) != set()
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {
        doc_id for doc_id, _ in actual
    }


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents(spark, [generate_text(1), None]), make_benchmark(spark).limit(0)
    )

    assert collect_values(result_df, "contaminated") == [False, False]
