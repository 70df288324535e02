"""Corpus operators configured with production settings and applied to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm import bpe, warc
from stopclock.llm.classifier import QualityClassifier
from stopclock.llm.collocations import find_collocations
from stopclock.llm.divergence import audit_sources
from stopclock.llm.jaccard_join import JaccardJoin
from stopclock.llm.mixing import DataMixture, assign_cyclic_weights
from stopclock.llm.quality_rules import QualityRules
from stopclock.llm.recompression import remove_repeated_windows
from stopclock.llm.secret_scan import BASE_PATTERNS, scan_secrets, format_spans
from stopclock.llm.suffix_array import Repeats
from stopclock.llm.tables import read_corpus_table, read_documents
from stopclock.workspace import new_scratch_path


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token IDs and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(rank_file)
    id_bytes = bpe.decode_tokens(
        "token_ids",
        [token_id.to_bytes(4, "little") for token_id in range(vocabulary.size)],
    )
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(id_bytes, 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using documents labelled good as the reference set."""
    documents = read_documents(spark, data_dir)
    return QualityRules.fit_labelled(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).judge(documents)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in a data mixture 1.5 times the corpus size, capped at two epochs.

    A partial epoch prioritizes documents that resemble those labelled good.
    """
    documents = read_documents(spark, data_dir)
    rules = QualityRules.fit_labelled(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return DataMixture(assign_cyclic_weights(documents), quality=rules.weight).allocate(
        documents
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A third of the IDs are held out to evaluate accuracy."""
    documents = read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    train_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = QualityClassifier.train(documents, train_labels).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and summarize the result per document."""
    deduplicated = remove_repeated_windows(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, by default to a new scratch directory, and read each record back."""
    files = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "archives"),
    )
    records = warc.index_archives(files)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return JaccardJoin.of(read_documents(spark, data_dir)).classes()


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated substrings of at least 200 bytes, and summarize the result per document."""
    documents = read_documents(spark, data_dir)
    deduplicated = Repeats.find(documents).cut(documents)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of maximal repeats of at least 200 bytes, with each repeat's length and frequency."""
    return Repeats.find(read_documents(spark, data_dir)).groups()


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among two- to four-word phrases that occur at least 30 times."""
    return find_collocations(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return match counts per base pattern, a digest of those matches, and all spans."""
    base_spans = F.filter("spans", lambda span: span.kind.isin(*BASE_PATTERNS))
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 50 most overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir))
