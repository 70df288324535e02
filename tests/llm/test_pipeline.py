"""End-to-end tests for the corpus pipeline, using a small corpus with one injected defect per stage."""

from __future__ import annotations

import hashlib
from collections import Counter

import tiktoken

import corpus_pipeline
from stopclock.llm import bpe
from stopclock.llm.scratch import materialize_and_clean_shuffles
from tests.llm.made_up import (
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    table,
)


def write_input_tables(spark, data_dir, rows: list[tuple]) -> str:
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(
        spark, [(row[0], 1) for row in rows[:20]], doc_id="int64", quality="int32"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(50)}
    repeated_passage = generate_text(100, 80)
    dirty_texts = {
        48: f"{texts[48]}\n{repeated_passage}",
        49: f"{repeated_passage}\n{texts[49]}",
        60: generate_text(60, 2000).replace(" ", "$$$ "),
        61: "too short",
        62: texts[1],
        63: apply_random_edits(texts[2], 1, 2),
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (texts | dirty_texts).items()
    ]
    result = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, rows)
    ).collect()

    expected_texts = texts | {48: f"{texts[48]}\n", 49: f"\n{texts[49]}"}
    expected_counts = {
        (doc_id, hashlib.sha256(text.encode()).hexdigest()): 2 - doc_id % 2
        for doc_id, text in expected_texts.items()
    }
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in result) == expected_counts
    )
    assert all(row.n_tokens == len(row.token_ids) > 300 for row in result)
    ranks = bpe.Vocabulary.read().ranks
    encoding = tiktoken.Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert all(
        row.token_ids == encoding.encode_ordinary(expected_texts[row.doc_id])
        for row in result
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    rows = [(*row, None) for row in make_edge_case_documents()]
    data_dir = write_input_tables(spark, tmp_path, rows)
    documents_df = make_corpus(spark, rows).selectExpr("*", "0L AS n_chars")
    *cleaned_dfs, encoded_df = (
        materialize_and_clean_shuffles(stage(spark, documents_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        df.dtypes == documents_df.dtypes and not df.isEmpty() for df in cleaned_dfs
    )
    assert encoded_df.count() == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).isEmpty()
