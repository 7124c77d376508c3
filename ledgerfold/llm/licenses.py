"""Detect license notices in documents. See ``license_matching`` for the matching algorithm.

The template set is small, so it is serialized in the task closure. Rows are processed independently
without a shuffle, and texts with no cue word never leave the JVM.
"""

import re
import tomllib
from collections.abc import Iterator, Sequence
from functools import partial
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.llm.corpus import doc_id, text_or_empty
from ledgerfold.llm.license_matching import CUE_PATTERN, LicenseMatcher, Template

_RESULT_SCHEMA = (
    "doc_id long, findings array<struct<license: string, start: int, end: int, saved_bytes: int,"
    " similarity: double, missing_words: array<string>, added_words: array<string>>>"
)


def standard_templates() -> list[Template]:
    """Load the short notices, SPDX tags and full texts of common software and content licenses."""
    file = resources.files(__package__).joinpath("license_templates.toml")
    return [
        Template(identifier, text)
        for identifier, variants in tomllib.loads(
            file.read_text(encoding="utf-8")
        ).items()
        for text in (
            *(f"Licensed under the {name}" for name in variants.get("names", [])),
            f"SPDX-License-Identifier: {identifier}",
            *variants.get("texts", []),
        )
    ]


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and its non-overlapping license ``findings``, in text order.

    Each finding has the ``license``, its ``start`` and ``end`` offsets in code points, the
    ``saved_bytes`` that made it a candidate, and the word-level diff: ``similarity``,
    ``missing_words`` and ``added_words``. Overlaps are resolved by the best word-level match, with
    ties broken by better compression. Raises ValueError if a template has no cue word.

    Null or empty texts have no findings. Long texts are not truncated, and duplicate rows are
    processed independently. Empty input returns no rows, and other columns are ignored.
    """
    templates = standard_templates() if templates is None else list(templates)
    for template in templates:
        if not re.search(CUE_PATTERN, template.text):
            raise ValueError(
                f"A template of {template.license} has none of the cues {CUE_PATTERN}"
            )
    text = when(
        text_or_empty().rlike(CUE_PATTERN), make_valid_utf8(text_or_empty())
    ).alias("text")
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    match_batches = partial(_match_license_batches, templates, to_arrow_schema(schema))
    return docs.select(doc_id(), text).mapInArrow(match_batches, schema)


def _match_license_batches(
    templates: Sequence[Template], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = LicenseMatcher(templates)
    for batch in batches:
        texts = (text.as_py() or "" for text in batch["text"])
        findings = [
            [finding._asdict() for finding in matcher.findings(text)] for text in texts
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings}, schema)
