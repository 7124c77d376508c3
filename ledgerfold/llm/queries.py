"""Predefined reports that each run one operator, as in production, on a table in a directory.

Long outputs are reported as SHA-256 digests, so that two runs can be compared row by row.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from ledgerfold.llm.decontamination import find_contamination
from ledgerfold.llm.licenses import find_licenses
from ledgerfold.llm.near_duplicates import find_near_duplicates
from ledgerfold.llm.personal_data import find_personal_data
from ledgerfold.llm.quality import classify_quality
from ledgerfold.llm.repeated_passages import remove_repeated_passages
from ledgerfold.llm.repetition import measure_repetition
from ledgerfold.llm.secret_scan import find_secrets
from ledgerfold.llm.spans import format_spans, filter_by_kind
from ledgerfold.llm.tokens import encode_texts
from ledgerfold.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    starter_labels,
    train_url_model,
)
from ledgerfold.sources.tables import read_table

# Basic rules: the minimum word count and the maximum percentage of words in repeated 5-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labeled as high quality and not labeled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in each document, and count its four most common kinds."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, ["email", "ip", "card", "phone"])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document and count those in the three known formats."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, ["assign", "access", "hex"])


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repetition metrics and flag documents that are too short or too repetitive."""
    metrics = measure_repetition(read_table(spark, data_dir, "documents"))
    n_words = col("n_words")
    n_repeated = col("repeat_words_5")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~col("is_repetitive")).alias("kept"),
        *(name for name in metrics.columns if name.startswith("dup_")),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, then report its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_texts(
        docs, tokenizer_file or default_tokenizer_file(), decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document by perplexity under a model trained on trusted documents."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 200 bytes or more and summarize the removed and kept bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains, verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("max_coverage"),
        to_json("matches").alias("matches"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the location and wording of each notice."""
    licenses = sort_array(array_distinct("findings.license"))
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("findings").cast("long").alias("n_notices"),
        array_join(licenses, ",").alias("licenses"),
        to_json("findings").alias("findings"),
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the model."""
    model = train_url_model(starter_labels(spark))
    return classify_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = col("spans")
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
