"""Synthetic test documents: random text, deliberately low-quality content and edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Document

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "document",
    "spans",
    "size",
    "key",
    "kept",
    "n_words",
    "score",
    "_salt",
    "set_id",
    "a.b",
)


def generate_text(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{edit_index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty or very long text, unusual characters, duplicate rows and edge-case IDs."""
    passage = generate_text(900, 80)
    return [
        (-(2**63), f"{generate_text(901, 20)} {passage}"),
        (2**63 - 1, f"{passage}\r\n\t{generate_text(902, 20)}"),
        (901, None),
        (902, ""),
        (903, " \t\n\v\f\r"),
        (904, "one"),
        (
            905,
            "no\N{NO-BREAK SPACE}break \x00 \x1c\x85 é𝄞 日本語  it's  \U00010570\U00011f50x "
            * 9,
        ),
        (906, "a" * 150_000),
        (907, "la " * 20_000),
        (908, generate_text(903, 30_000)),
        *[(909, generate_text(904, 70))] * 3,
        (910, generate_text(905, 70)),
        (910, generate_text(906, 70)),
        (None, passage),
        (None, generate_text(907, 70)),
        (None, None),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    schema = pa.schema(column_types.items())
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    ).coalesce(3)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns that collide with internal names."""
    documents_df = table(spark, rows, doc_id="int64", text="string", source="string")
    return documents_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_labelled_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(text, lang[, source])`` rows, adding columns that collide with internal names."""
    documents_df = table(spark, rows, text="string", lang="string", source="string")
    return documents_df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "tag", "term", "count")
        ),
    )


def read_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
