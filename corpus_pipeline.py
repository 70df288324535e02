"""Corpus preprocessing pipeline: quality filtering, near-duplicate and substring deduplication, mixing, tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Handling of nulls, duplicate rows and other edge
cases is documented on each stage's operator in :mod:`stopclock.llm`; empty input always produces
empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm import bpe
from stopclock.llm.jaccard_join import JaccardJoin
from stopclock.llm.mixing import DataMixture, assign_cyclic_weights
from stopclock.llm.quality_rules import QualityRules
from stopclock.llm.scratch import (
    trigger_driver_cleanup,
    materialize_and_clean_shuffles,
    temporary_table,
)
from stopclock.llm.suffix_array import Repeats
from stopclock.llm.tables import read_corpus_table
from stopclock.operators.layout import repartition_if_small


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass quality rules fitted on those labelled good. Rows with null text are dropped."""
    docs = _materialize_stage_input(docs)
    return QualityRules.fit_labelled(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return JaccardJoin.of(_materialize_stage_input(docs)).keep_one_per_class()


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, drop documents left empty, and recompute ``n_chars`` if present."""
    docs = _materialize_stage_input(docs)
    deduped = Repeats.find(docs).remove_from(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, favouring documents similar to those labelled good.

    A document sampled twice produces two rows with the same id.
    """
    docs = _materialize_stage_input(docs)
    rules = QualityRules.fit_labelled(docs, read_corpus_table(spark, sf_dir, "labels"))
    return DataMixture(assign_cyclic_weights(docs), quality=rules.weight).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens."""
    vocabulary = bpe.Vocabulary.read()
    return bpe.encode(_materialize_stage_input(docs), vocabulary).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "decoded_sha256": F.sha2(bpe.decode("token_ids", vocabulary), 256),
        }
    )


def _materialize_stage_input(docs: DataFrame) -> DataFrame:
    """Free memory held by the previous stage and repartition small inputs ahead of expensive work."""
    trigger_driver_cleanup(docs.sparkSession)
    return repartition_if_small(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written to shared storage as Parquet, read back, and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                temporary_table(stage(spark, docs, sf_dir))
            )
    with cleanup_stack:
        return materialize_and_clean_shuffles(last_stage(spark, docs, sf_dir))
