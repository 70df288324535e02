"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from stopclock.llm import bpe
from stopclock.llm.packs import unpack_records
from tests.comparing import assert_same_rows, settings
from tests.llm.made_up import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.test_query_plans import get_physical_plan

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def assert_matches_tiktoken(
    spark, vocabulary: bpe.Vocabulary, documents: list, **options
) -> None:
    reference = tiktoken.Encoding(
        "",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded_df = bpe.encode(make_corpus(spark, documents), vocabulary, **options)
    round_trip_df = encoded_df.withColumn(
        "decoded", bpe.decode("token_ids", vocabulary).cast("string")
    )
    texts = [(doc_id, text or "") for doc_id, text in documents]
    assert_same_rows(
        round_trip_df,
        [(doc_id, reference.encode_ordinary(text), text) for doc_id, text in texts],
    )


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, rank_file):
    rng = random.Random(1)
    alphabet = "ab the ing'sll  \n\t09.-=é日𝄞 ́"
    random_docs = [
        (doc_id, "".join(rng.choices(alphabet, k=200))) for doc_id in range(40)
    ]
    boundary_docs = [
        (length, "".join(rng.choices("aehnt", k=length)))
        for length in (511, 512, 513, 5000)
    ]
    vocabulary = bpe.Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], rank_file)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_tiktoken(
            spark,
            vocabulary,
            [*make_edge_case_documents(), *random_docs, *boundary_docs],
        )


def test_lexicon_and_small_blocks_do_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_PER_BLOCK", 1000)
    documents = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(50)]
    vocabulary = bpe.Vocabulary(BYTE_VOCABULARY | {b" w": 256, b"12": 257, b" w1": 258})
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_tiktoken(spark, vocabulary, documents, sample_bytes=5000)


def test_ties_merge_leftmost_and_in_vocabulary_words_skip_merging(spark):
    tokens = [b"aaa", b"ba", b"aa", b"ab", b"aab", b"bab", b"ccc"]
    words = [
        format(i, "b").translate(str.maketrans("01", "ab"))[1:] for i in range(2, 256)
    ]
    vocabulary = bpe.Vocabulary(
        BYTE_VOCABULARY | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    assert_matches_tiktoken(
        spark, vocabulary, list(enumerate([*words, "ccc", "cccc", "".join(words)]))
    )


def test_encodes_text_with_more_distinct_words_than_block_size(spark, monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_PER_BLOCK", 1 << 16)
    assert_matches_tiktoken(
        spark,
        bpe.Vocabulary(BYTE_VOCABULARY | {b"12": 256}),
        [(1, " ".join(map(str, range(70_000)))), (2, "12")],
    )


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_encode_handles_empty_corpus_and_null_text(spark, documents):
    assert_matches_tiktoken(spark, bpe.Vocabulary(BYTE_VOCABULARY), documents)


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ids_df = table(spark, [(0,)], zero="int32").selectExpr(
        "array(195, NULL, 256, -1, zero) AS ids"
    )
    assert (
        ids_df.select(bpe.decode("ids", bpe.Vocabulary(BYTE_VOCABULARY))).first()[0]
        == b"\xc3\x00"
    )


def test_encode_uses_one_python_worker_per_task(spark):
    encoded_df = bpe.encode(
        make_corpus(spark, [(1, "one")]), bpe.Vocabulary(BYTE_VOCABULARY)
    )
    assert get_physical_plan(encoded_df).count("MapInArrow") == 1


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize("sample_bytes", [2000, 10**9])
def test_lexicon_size_is_capped_regardless_of_sample_size(
    spark, monkeypatch, sample_bytes
):
    lexicons, build_lexicon = [], bpe._lexicon
    monkeypatch.setattr(bpe, "MAX_LEXICON_WORDS", 40)
    monkeypatch.setattr(
        bpe,
        "_lexicon",
        lambda *args: lexicons.append(build_lexicon(*args)) or lexicons[-1],
    )
    documents = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(50)]
    assert_matches_tiktoken(
        spark,
        bpe.Vocabulary(BYTE_VOCABULARY | {b" w": 256}),
        documents,
        sample_bytes=sample_bytes,
    )
    assert [len(unpack_records(lexicon.value)) for lexicon in lexicons] == [40]


def test_merge_plan_has_single_array_min_and_no_array_wrapper(spark):
    words_df = spark.range(1).selectExpr(
        "array(int(id), 1) AS word", "array_repeat(map(int(id), -1), 3) AS ranks"
    )
    merged_df = words_df.select(
        bpe._fold_merges(words_df.word, words_df.ranks, 3).alias("ids")
    )
    plan = get_physical_plan(merged_df)
    assert (
        plan.count("array_min(") == 1 and "transform(array(array_position" not in plan
    )
    assert merged_df.first().ids == [2]
