"""Tests for detecting license notices in any layout and rejecting materially different wording."""

import pytest

from ledgerfold.llm.__main__ import main
from ledgerfold.llm.license_matching import LicenseMatcher, Template
from ledgerfold.llm.licenses import find_licenses, standard_templates
from tests.llm.support import (
    make_documents,
    collect_sorted_by_id,
    generate_text,
    sample_texts,
)

SAMPLE_NOTICES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "MIT License",
}


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher(standard_templates())


def full_license_text(license_id):
    return max(
        (t.text for t in standard_templates() if t.license == license_id), key=len
    )


def test_report_matches_substring_search(spark, sample_dir, tmp_path):
    main(["license_report", sample_dir, f"{tmp_path}/report"])

    rows = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/report"))
    assert [row["licenses"] for row in rows] == [
        ",".join(
            license_id
            for license_id, notice in SAMPLE_NOTICES.items()
            if notice in text
        )
        for text in sample_texts(sample_dir)
    ]


def test_detects_every_template_regardless_of_formatting(matcher):
    for seed, template in enumerate(standard_templates()):
        comment_text = template.text.upper().replace(" ", "\n * ")
        for notice in (template.text, comment_text):
            findings = matcher.findings(
                f"{generate_text(seed, 400)}\n{notice}\n{generate_text(-seed)}"
            )
            assert [finding.license for finding in findings] == [
                template.license
            ], notice


@pytest.mark.parametrize(
    "text",
    [
        "This is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 1.",
        "You need a fishing license, and permission from the owner.",
        "Some rights reserved.",
        full_license_text("MIT").replace("is hereby granted", "is not hereby granted"),
    ],
)
def test_rejects_materially_different_wording(matcher, text):
    assert matcher.findings(text) == []


def test_reports_minor_wording_differences(matcher):
    text = "é " + full_license_text("MIT").strip().replace(
        "any person", "every single person"
    )

    (finding,) = matcher.findings(text)

    assert (finding.license, finding.start, finding.end) == ("MIT", 2, len(text) - 1)
    assert (finding.missing_words, finding.added_words) == (
        ["any"],
        ["every", "single"],
    )


def test_detects_each_notice_once_in_long_document(spark):
    notice_pair = "All rights reserved. Released under the MIT Licence. "
    text = (
        generate_text(1, 20_000) + notice_pair * 200 + full_license_text("BSD-3-Clause")
    )

    (row,) = collect_sorted_by_id(find_licenses(make_documents(spark, [text])))

    expected = ["LicenseRef-All-Rights-Reserved", "MIT"] * 200 + ["BSD-3-Clause"]
    assert [finding["license"] for finding in row["findings"]] == expected


def test_accepts_custom_templates_only_with_cue_words(spark):
    custom_template = Template(
        "House", "Licensed to members of the made-up reading club only"
    )
    docs = make_documents(spark, [f"{generate_text(1)} {custom_template.text}."])

    (row,) = collect_sorted_by_id(find_licenses(docs, [custom_template]))

    assert [finding["license"] for finding in row["findings"]] == ["House"]
    with pytest.raises(ValueError, match="cues"):
        find_licenses(docs, [Template("House", "For members only")])
