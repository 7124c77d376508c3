"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from ledgerfold.llm.personal_data import find_personal_data, mask_personal_data
from ledgerfold.llm.queries import personal_data_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    make_documents,
    collect_sorted_by_id,
    sample_texts,
)
from tests.support import physical_plan


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

FRAGMENTS = [
    *"@.+- ()_\n0a\U0001f600é",
    "ann@example.org",
    "b.c",
    "10.0.0.255",
    "0000000000000000000001.2.3.256",
    "4111 1111 1111 1111",
    "000000000000",
    "+1 (555) 555-0100",
]


def test_report_matches_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(400)]
    texts = [
        *sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
    ]

    rows = collect_sorted_by_id(
        personal_data_report(spark, write_documents_table(spark, tmp_path, texts))
    )

    for text, row in zip(texts, rows, strict=True):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        expected_spans = ",".join(entry for *_, entry in spans)
        assert row["spans"] == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            expected_spans.count(k) for k in REFERENCE_RULES
        ]


def test_validates_checksums_and_adjusts_score_by_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "my card 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111-1111-1111-1111": [("card", 0.5)],
        "my card 4111-1111-1111-1112": [],
        "SSN: 123-45-6789": [("ssn", 0.7)],
        "123-45-6789 is her social security no": [],
        "SSN: 666-45-6789": [],
        "routing 111000025": [("routing", 0.6)],
        "routing 111000026": [],
        "page 111000025": [],
        "(555) 555-0100 (mobile)": [("local_phone", 0.7)],
        "lot 555-555-0100": [],
    }

    rows = collect_sorted_by_id(
        find_personal_data(make_documents(spark, list(expected)))
    )

    actual = [[(span["kind"], span["score"]) for span in row["spans"]] for row in rows]
    assert dict(zip(expected, actual, strict=True)) == expected


def test_context_window_extends_across_adjacent_matches(spark):
    emoji = "\U0001f600"
    expected = {
        "Phone: 555-123-4567 or 555-765-4321": "Phone: [LOCAL_PHONE] or [LOCAL_PHONE]",
        "123-45-6789, 234-56-7890 (SSN)": "[SSN], [SSN] (SSN)",
        "routing 111000025, 111000025": "routing [ROUTING], [ROUTING]",
        f"tel{emoji * 37}555-123-4567": f"tel{emoji * 37}[LOCAL_PHONE]",
        f"tel{emoji * 38}555-123-4567": f"tel{emoji * 38}555-123-4567",
    }

    rows = collect_sorted_by_id(
        mask_personal_data(make_documents(spark, list(expected)))
    )

    assert [row["text"] for row in rows] == list(expected.values())


def test_masking_replaces_only_matched_spans(spark):
    expected = {
        "\ufeff\U0001f600 ann@example.org\ufeffé10.0.0.1": "\ufeff\U0001f600 [EMAIL]\ufeffé[IP]",
        "ann@10.0.0.1.example.org, too": "[EMAIL], too",
        "ann@example.org+1 555 555 0100": "[EMAIL][PHONE]",
        "10.0.0.1 " * 20_000: "[IP] " * 20_000,
        "1" * 200_000 + " @" + "a." * 100_000: "1" * 200_000 + " @" + "a." * 100_000,
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }

    rows = collect_sorted_by_id(
        mask_personal_data(make_documents(spark, list(expected)))
    )

    assert [
        row["text"] == text for row, text in zip(rows, expected.values(), strict=True)
    ] == ([True] * len(expected))


def test_report_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = physical_plan(personal_data_report(spark, sample_dir))

    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
