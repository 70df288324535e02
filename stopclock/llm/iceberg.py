"""Iceberg query for terms with a high document frequency, using byte prefixes to prune rare terms early.

A term's document frequency never exceeds that of its prefix. Prefixes are therefore counted first,
those below the threshold are pruned along with all their terms, and the rest are extended to twice
the width, until only complete terms remain.

The texts are scanned once. Among a document's sorted terms, exactly one is the first with each
prefix, and a term that is first at one level is first at all later levels. Each term is stored with the
earliest level at which it is first, so a plain sum gives the distinct document count of any prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.columns import text_or_empty
from stopclock.llm.scratch import (
    materialize_and_clean_shuffles,
    small_arrow_batches,
    temporary_table,
)
from stopclock.llm.tokens import Tokens, blocks, terminated_text
from stopclock.operators.layout import union_by_name
from stopclock.operators.lookup import LookupTable

# A term is a run of ASCII letters and non-ASCII characters.
TERM_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

BLOCK_BYTES = 8 * 1024**2


def label(column: str) -> Column:
    """Return a document label column with nulls replaced by the empty string."""
    return text_or_empty(column).alias(column)


def find_frequent_terms(
    documents: DataFrame, min_documents: int = 30, first_width: int = 4
) -> DataFrame:
    """Find the terms that occur in at least ``min_documents`` documents of a language.

    Returns ``lang``, binary ``term``, ``n_documents`` and ``occurrences``.

    ASCII letters are lowercased. A null text or language is treated as empty, and texts and terms may be
    of any length. Every row counts as a document, including duplicates. Only ``text`` and ``lang`` are
    read, and empty input gives an empty result.
    """
    term_counts = documents.select(label("lang"), terminated_text()).mapInArrow(
        partial(_count_terms, first_width=first_width),
        "lang string, term binary, first_at int, n_documents bigint, occurrences bigint",
    )
    complete_terms = []
    with small_arrow_batches(documents.sparkSession), ExitStack() as temp_tables:
        for level in count():
            with temp_tables.pop_all():
                term_counts = temp_tables.enter_context(temporary_table(term_counts))
            width = first_width << level
            prefixed = term_counts.withColumn("prefix", F.substring("term", 1, width))
            doc_count = F.expr(
                f"sum(n_documents) FILTER (WHERE first_at <= {level}) AS n_documents"
            )
            prefix_counts = prefixed.groupBy("lang", "prefix").agg(
                doc_count, F.sum("occurrences").alias("occurrences")
            )
            frequent = materialize_and_clean_shuffles(
                prefix_counts.filter(F.col("n_documents") >= min_documents)
            )

            complete_terms.append(
                frequent.filter(F.length("prefix") < width).withColumnRenamed(
                    "prefix", "term"
                )
            )
            pending_prefixes = LookupTable.of_keys(
                frequent.filter(F.length("prefix") == width), ["lang", "prefix"]
            )
            if not pending_prefixes.size_in_bytes:
                return union_by_name(complete_terms)
            term_counts = pending_prefixes.matched(
                prefixed.filter(F.length("term") >= width)
            ).drop("prefix")


def _count_terms(
    batches: Iterator[pa.RecordBatch], first_width: int
) -> Iterator[pa.RecordBatch]:
    """Count documents and occurrences in each block, grouped by language, term and ``first_at`` level."""
    for block in blocks(batches, BLOCK_BYTES):
        terms, text_ids, term_ids, occurrences = _count_sorted_terms_per_text(
            block["text"]
        )
        first_at = np.zeros(len(term_ids), np.int32)
        width = first_width
        non_first = 1 + np.flatnonzero(text_ids[1:] == text_ids[:-1])
        while len(non_first):
            prefix_ids = (
                pc.binary_slice(terms, 0, width).dictionary_encode().indices.to_numpy()
            )
            non_first = non_first[
                prefix_ids[term_ids[non_first]] == prefix_ids[term_ids[non_first - 1]]
            ]
            first_at[non_first] += 1
            width *= 2

        langs = block["lang"].dictionary_encode()
        keys = {
            "lang": langs.indices.take(text_ids),
            "term": term_ids,
            "first_at": first_at,
        }
        groups = pa.table({**keys, "times": occurrences}).group_by(
            list(keys), use_threads=False
        )
        sums = groups.aggregate([("times", "count"), ("times", "sum")])
        decoded = {
            "lang": langs.dictionary.take(sums["lang"]),
            "term": terms.take(sums["term"]).cast(pa.binary()),
        }
        counts = {
            "first_at": sums["first_at"],
            "n_documents": sums["times_count"],
            "occurrences": sums["times_sum"],
        }
        yield from pa.table(decoded | counts).to_batches()


def _count_sorted_terms_per_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and parallel arrays of text id, term id and count, ordered by text and term."""
    tokens = Tokens.of(texts, TERM_SEPARATORS)
    encoded = tokens.values.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    term_ids = np.argsort(order)[encoded.indices.to_numpy()]
    pairs, occurrences = np.unique(
        tokens.text_numbers() << 32 | term_ids, return_counts=True
    )
    return encoded.dictionary.take(order), pairs >> 32, pairs & 0xFFFFFFFF, occurrences
