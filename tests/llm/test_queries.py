"""Test the corpus queries on sample tables against reference SQL, brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken

from stopclock.definitions import build_sql_definition
from stopclock.llm import bpe, queries
from stopclock.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.brute_force import cluster_near_duplicates, remove_repeated_bytes
from tests.llm.made_up import read_documents
from tests.test_query_plans import get_physical_plan


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def defined(query_name: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(build_sql_definition(query_name)).fetchall()


def test_token_round_trip(spark, small_tables):
    ranks = bpe.Vocabulary.read().ranks
    encode = tiktoken.Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    encoded = (
        (doc_id, np.array(encode(text), "<u4"), text)
        for doc_id, text in read_documents(small_tables)
    )
    expected = [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode()))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.token_round_trip(spark, small_tables), expected)


@pytest.mark.parametrize("tables", ["small_tables", "sample_tables"])
def test_quality_verdicts_match_labels_and_keep_unlabelled_prose(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(verdicts_df))
    joined_rows = verdicts_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert_same_rows((row[:7] for row in joined_rows), defined("text_shapes", data_dir))
    base_passed_rows = [row for row in joined_rows if not row.base_failed]
    assert all(
        row.kept == row.quality for row in base_passed_rows if row.quality is not None
    )
    assert all(row.kept for row in base_passed_rows if not row.n_symbols)


def test_source_mix_is_within_tolerance_of_each_target(spark, sample_tables):
    mix_df = queries.source_mix(spark, sample_tables)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(mix_df))
    source_stats = (
        mix_df.toPandas()
        .groupby(["source", "target"], as_index=False)
        .agg({"taken": "sum", "size": "max"})
    )
    assert (
        abs(source_stats.taken - source_stats.target) <= source_stats["size"] / 2
    ).all()


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_tables):
    labels_df = read_corpus_table(spark, sample_tables, "labels")
    scores_df = (
        queries.quality_scores(spark, sample_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_df = (
        scores_df.selectExpr("quality", "int(predicted = quality) AS right")
        .groupBy("quality")
        .avg("right")
    )
    assert [accuracy >= 0.9 for _, accuracy in accuracy_df.collect()] == [True, True]


def test_repeated_window_removal(spark, small_tables):
    result_df = queries.repeated_window_removal(spark, small_tables)
    assert_same_rows(result_df, defined("repeated_window_removal", small_tables))


def test_archive_round_trip(spark, small_tables):
    expected_df = read_corpus_table(spark, small_tables, "pages").selectExpr(
        "page_id", "octet_length(html)", "NULL"
    )
    result_df = queries.archive_round_trip(spark, small_tables)
    assert_same_rows(
        result_df.select("page_id", "payload_bytes", "problem"), expected_df
    )


def test_near_duplicate_classes(spark, small_tables):
    clusters_df = queries.near_duplicate_classes(spark, small_tables).drop("copy_of")
    assert_same_rows(clusters_df, cluster_near_duplicates(read_documents(small_tables)))


def test_repeated_byte_removal(spark, small_tables):
    reference = remove_repeated_bytes(read_documents(small_tables), 200)
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in reference
    ]
    assert_same_rows(queries.repeated_byte_removal(spark, small_tables), expected)


def test_maximal_repeat_groups_are_maximal_and_cover_all_repeated_bytes(
    spark, small_tables
):
    texts = {doc_id: text.encode() for doc_id, text in read_documents(small_tables)}
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for row in queries.maximal_repeat_groups(spark, small_tables).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (texts[row.doc_id], row.position)
        )
        covered_offsets[row.doc_id].update(
            range(row.position, row.position + row.length)
        )
    for (_, length, count), occurrences in groups.items():
        assert (
            count == len(occurrences) > 1
            and len({text[start : start + length] for text, start in occurrences}) == 1
        )
        for offset in (-1, length):
            adjacent_bytes = {
                text[start + offset : start + offset + 1] for text, start in occurrences
            }
            assert len(adjacent_bytes) > 1 or adjacent_bytes == {b""}
    reference = remove_repeated_bytes(read_documents(small_tables), 200)
    expected = {
        doc_id: {pos for span in spans for pos in range(*span)}
        for doc_id, _, spans, _ in reference
        if spans
    }
    assert expected and covered_offsets == expected


def test_top_collocations(spark, sample_tables):
    result_df = queries.top_collocations(spark, sample_tables)
    expected = defined("top_collocations", sample_tables)
    assert expected and {
        sql_type
        for name, sql_type in result_df.dtypes
        if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_same_rows(result_df, expected)


def test_source_divergence(spark, sample_tables):
    result_df = queries.source_divergence(spark, sample_tables)
    expected = defined("source_divergence", sample_tables)
    assert expected and result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(result_df, expected)
