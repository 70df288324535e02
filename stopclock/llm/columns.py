"""Column expressions and row keys shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def null_safe_join_key(column: Column) -> Column:
    """Encode a string column as a join key in which null matches only null."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise, Spark re-evaluates an expression referenced inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant(value: list, sql_type: str) -> Column:
    """Build a single literal from a large list, avoiding the JVM call per element that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), sql_type)


def row_key() -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty()).alias("row_key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``row_key`` and a non-null ``text`` for each row."""
    return documents.select(
        F.col("doc_id").cast("bigint"), row_key(), text_or_empty().alias("text")
    )


def join_findings(df: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``df`` to per-document ``findings`` on ``row_key`` and a null-safe match of ``doc_id``."""
    renamed = findings.withColumnsRenamed(
        {"doc_id": "found_id", "row_key": "found_key"}
    )
    join_condition = (F.col("row_key") == F.col("found_key")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("found_id"))
    return df.join(renamed, join_condition, how).drop("found_id", "found_key")
