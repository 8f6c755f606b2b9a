"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Nulls, blank text, Unicode whitespace, a duplicate row, a very long document and a very long word.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "no break  wide 𝒳 É"),
    (-5, "sent twice"),
    (-5, "sent twice"),
    (None, "a text without an id"),
    (-6, " ".join(f"w{i:x}" for i in range(30_000))),
    (2**62, "z" * 200_000),
]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "shard",
    "others",
    "node",
    "id",
    "row",
    "row_count",
    "digest",
    "col",
    "_rank",
    "_tie",
    "_cell",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def records(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def assert_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_prose(
    rng: Random, num_sentences: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        " ".join(random_words(rng, 9, alphabet)).capitalize() + "."
        for _ in range(num_sentences)
    )
