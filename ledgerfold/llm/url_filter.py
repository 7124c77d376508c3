"""Filter crawled URLs with explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. It has a
fixed number of weights and scores each URL independently in the JVM, so there is no shuffle.
"""

import csv
import string
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from ledgerfold.operators.frames import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 17
REGULARIZATION = 1e-3
BLOCK_PROBABILITY = 0.5

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """The ``verdict`` for a ``host`` and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def starter_labels(spark: SparkSession) -> DataFrame:
    """Load a small synthetic training set of URLs and verdicts, for use until you have your own.

    It blocks gambling, online pharmacies, adult sites, advertising, link farms, scams and piracy.
    """
    file = resources.files(__package__).joinpath("labelled_urls.csv")
    rows = list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))
    return create_small_dataframe(
        spark, rows, StructType.fromDDL("verdict string, url string")
    )


def train_url_model(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on rows with a non-null ``url`` and a ``verdict`` of allow or block.

    Raises ValueError unless both verdicts are present.
    """
    valid_df = labelled_df.where(isnotnull("url") & col("verdict").isin(ALLOW, BLOCK))
    if valid_df.select("verdict").distinct().count() < 2:
        raise ValueError("Training needs both allowed and blocked URLs")
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    estimator = LogisticRegression(
        regParam=REGULARIZATION, standardization=False, tol=1e-4
    )
    return estimator.fit(_with_features(valid_df.select(label, *_host_and_path())))


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = BLOCK_PROBABILITY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes the query and
    fragment. Both are empty if ``url`` is null or has no ``://``. The longest matching rule takes
    precedence, with ties broken by input order. If no rule matches, ``rule`` is null and the URL is
    blocked when its probability is at least ``block_threshold``. URLs are never truncated, and
    duplicate rows are classified independently. A null ``page_id`` is passed through.
    Empty input returns no rows, and other columns are ignored.
    """
    scored_df = model.transform(
        _with_features(pages.select("page_id", *_host_and_path()))
    )
    probability = vector_to_array(col("probability"))[1]
    model_verdict = when(probability >= block_threshold, BLOCK).otherwise(ALLOW)
    rule_decisions = [
        when(
            _matches_rule(rule),
            _decision(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    decision = coalesce(
        *rule_decisions, _decision(lit(None).cast("string"), model_verdict)
    )
    return scored_df.withColumn("decision", decision).select(
        "page_id",
        "host",
        "path",
        "decision.*",
        F.round(probability, 6).alias("block_probability"),
    )


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(nvl("url", lit("")), _HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), path.alias("path")


def _matches_rule(rule: Rule) -> Column:
    in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return in_domain & col("path").startswith(rule.path)


def _decision(rule: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), verdict.alias("verdict"))


def _with_features(urls: DataFrame) -> DataFrame:
    """Add binary n-gram ``features``, L2-normalized so that long URLs carry no extra weight."""
    ngrams = concat(
        *(_ngrams(col_name, n) for col_name in ("host", "path") for n in NGRAM_LENGTHS)
    )
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="hashed", numFeatures=FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    return normalizer.transform(hashing_tf.transform(urls.withColumn("ngrams", ngrams)))


def _ngrams(col_name: str, length: int) -> Column:
    """Extract character n-grams from a column after normalizing case, separators and numbers."""
    normalized = regexp_replace(
        lower(concat(lit("/"), col_name, lit("/"))), r"\p{Punct}+", " "
    )
    normalized = regexp_replace(normalized, "[0-9]+", "0")
    return regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{length}}}))."), 1)
