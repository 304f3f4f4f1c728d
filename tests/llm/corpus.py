"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from oddsledger.session import create_metadata_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break and\u0085more É é",
    "nul\x00byte \U0001f600 漢字かな",
    "a\na\r\n\n \n a\na",
    "#*$%&|<> <s> \\n",
    "x" * 30_000,
    "again " * 3_000,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.translate(_TO_LOWER) if lower else text)


def random_words(rng: random.Random, num_words: int, word_length: int = 5) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=word_length))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, word_length: int = 5) -> str:
    return " ".join(random_words(rng, num_words, word_length))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_metadata_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents_df(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others likely to cause name collisions or quoting bugs."""
    return df.withColumns(dict.fromkeys([*names, "row", "count", "a.b"], lit("mine")))


def collect_sorted_records(
    df: DataFrame | pa.Table, sort_by: str = "doc_id"
) -> list[dict]:
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return table.sort_by(sort_by).to_pylist()
