"""Small synthetic corpora and helpers for testing the text operators."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, query

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "one",
    "\n\nsame line\n \nsame line\r\nsame line\n \n",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul \ufeffmark",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 é 漢字 \U0001f600\U0001f600 it's 12³",
    "x" * 5_000,
    "ab " * 2_000,
]

_SYLLABLES = "ka lo mi ren tu vas pe shi don ar".split()
_SMALL_WORDS = "the of and to in a is that".split()


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SMALL_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int = 80) -> str:
    """Generate a text of ``count`` synthetic words, grouped into ten-word sentences."""
    tokens = words(seed, count)
    sentences = (" ".join(tokens[start : start + 10]) for start in range(0, count, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of English documents from ``texts``, with sequential IDs from 0."""
    rows = [
        (doc_id, text, "en", "test", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_DDL, *rows).repartition(partitions)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows of ``df`` as dictionaries, sorted by ``id_column``."""
    return df.toArrow().sort_by(id_column).to_pylist()


def sample_texts(sample_dir: str) -> list[str]:
    """Return the sample texts ordered by ``doc_id``, which is sequential from 0."""
    return query(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()


def write_documents_table(
    spark: SparkSession, data_dir: object, texts: Sequence[str | None]
) -> str:
    """Write ``texts`` as the ``documents`` table in ``data_dir`` and return the directory path."""
    make_documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)
