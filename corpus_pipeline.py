"""Turn raw documents into tokens for training: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the Spark session, the previous stage's full output, and the data directory.
All but the last preserve the input columns, including extra columns with any name. Empty input
yields empty output. Text is never truncated, and nulls in other columns are passed through.
Duplicate rows are kept or dropped together until deduplication reduces them to one row.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ledgerfold.llm.decontamination import drop_contaminated
from ledgerfold.llm.near_duplicates import drop_near_duplicates
from ledgerfold.llm.personal_data import mask_personal_data
from ledgerfold.llm.quality import drop_low_quality
from ledgerfold.llm.queries import default_tokenizer_file, trusted_ids
from ledgerfold.llm.tokens import encode_texts
from ledgerfold.session import build_session
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not resemble the trusted set or that contain no words."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by tags, and bring ``n_chars`` up to date. Null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, producing ``token_ids``, ``n_tokens`` and the ``decoded`` text."""
    encoded_df = encode_texts(docs, default_tokenizer_file(), decoded=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_masking", mask),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
