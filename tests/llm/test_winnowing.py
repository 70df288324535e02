"""Test winnowing against a reference implementation and verify its match detection guarantee."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as some
from pyspark.sql import functions as F

from stopclock.llm import winnowing
from stopclock.llm.batches import RaggedArray
from stopclock.llm.hashing import GOLDEN_RATIO_64, STRIP_SIZE
from tests.comparing import assert_same_rows
from tests.llm.brute_force import sliding_windows
from tests.llm.made_up import make_corpus, make_edge_case_documents, generate_text


def expected_fingerprints(
    data: bytes, ngram_size: int, window: int
) -> list[tuple[int, int]]:
    powers = [pow(GOLDEN_RATIO_64, i + 1, 2**64) for i in range(ngram_size)]
    hashes = [
        sum(map(int.__mul__, ngram, powers)) % 2**64
        for ngram in sliding_windows(data, ngram_size)
    ]
    selected = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in sliding_windows(range(len(hashes)), window)
    }
    return [(position, hashes[position]) for position in sorted(selected)]


def assert_matches_reference(texts: list[str], ngram_size: int, window: int) -> None:
    data = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    rows, positions, hashes, _, _ = winnowing.select_grams(data, ngram_size, window)
    actual = list(
        zip(*map(np.ndarray.tolist, (rows, positions - data.offsets[rows], hashes)))
    )
    expected = (
        expected_fingerprints(text.encode(), ngram_size, window) for text in texts
    )
    assert actual == [
        (row, *entry)
        for row, fingerprint in enumerate(expected)
        for entry in fingerprint
    ]


@search(deadline=None, database=None, derandomize=True)
@given(
    some.lists(some.text("abé", max_size=40), max_size=5),
    some.integers(1, 4),
    some.integers(1, 9),
)
def test_each_window_selects_rightmost_minimum_hash(texts, ngram_size, window):
    assert_matches_reference(texts, ngram_size, window)


def test_text_spanning_multiple_hash_chunks_matches_reference():
    assert_matches_reference(
        ["short", generate_text(1, STRIP_SIZE // 2), "ab" * 50], 5, 12
    )


def test_edge_case_documents_are_fingerprinted(spark):
    documents = make_edge_case_documents()
    fingerprints_df = winnowing.fingerprint_documents(make_corpus(spark, documents))
    sizes_df = fingerprints_df.select(
        "doc_id", F.least(F.size("fingerprint"), F.lit(2))
    )
    assert_same_rows(
        sizes_df,
        [(doc_id, bool(text) + (len(text or "") > 64)) for doc_id, text in documents],
    )
    distinct_df = fingerprints_df.select(
        winnowing.fingerprint_to_hex(F.col("fingerprint"))
    ).distinct()
    assert distinct_df.count() == len({text or "" for _, text in documents})
    assert winnowing.fingerprint_documents(make_corpus(spark, [])).isEmpty()


def test_text_shorter_than_window_keeps_all_ngrams(spark):
    texts = [
        generate_text(length, 90)[:length]
        for length in (16, 200, 0, 17, 15, 63, 64, 1, 40)
    ]
    for doc_id, fingerprint in winnowing.fingerprint_documents(
        make_corpus(spark, enumerate(texts))
    ).collect():
        data, actual = texts[doc_id].encode(), [
            (entry.position, entry.hash % 2**64) for entry in fingerprint
        ]
        if 0 < len(data) < 16:
            assert [position for position, _ in actual] == [0]
        else:
            assert actual == expected_fingerprints(
                data, 16, 1 if len(data) < 64 else 49
            )


def test_short_text_similarity_reflects_partial_overlap(spark):
    text = generate_text(1, 20)[:40]
    pairs_df = make_corpus(
        spark,
        [
            (prefix_len, text, text[:prefix_len].ljust(40, "-"))
            for prefix_len in (15, 30, 40)
        ],
    )
    fingerprints_df = pairs_df.select(
        "doc_id",
        *(winnowing.fingerprint(name).alias(name) for name in ("text", "source")),
    )
    similarity_df = fingerprints_df.select(
        "doc_id", winnowing.jaccard_similarity(F.col("text"), F.col("source"))
    )
    assert_same_rows(similarity_df, [(15, 0.0), (30, 15 / 35), (40, 1.0)])


def test_shared_64_byte_substrings_are_detected_at_correct_offsets(spark):
    source = generate_text(1, 2000, vocabulary=10**9)
    offsets = range(1, len(source) - 64, 97)
    documents = [
        (0, source),
        *(
            (offset, f"{'-' * (offset % 7)}{source[offset : offset + 64]}!")
            for offset in offsets
        ),
    ]
    matches_df = winnowing.find_earlier_matches(
        winnowing.fingerprint_documents(make_corpus(spark, documents))
    )
    aligned_df = matches_df.filter(
        "source_id = 0 AND source_position - position + doc_id % 7 = doc_id"
    )
    assert {match.doc_id for match in aligned_df.collect()} == set(offsets)


def test_jaccard_similarity_tracks_overlap_ratio(spark):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    pairs = [
        (None, ""),
        (text_a, text_a),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        (text_a, None),
    ]
    documents_df = make_corpus(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    fingerprints_df = documents_df.select(
        "doc_id",
        *(winnowing.fingerprint(name).alias(name) for name in ("text", "source")),
    )
    similarity_df = fingerprints_df.select(
        "doc_id",
        F.round(winnowing.jaccard_similarity(F.col("text"), F.col("source")), 1),
    )
    assert_same_rows(similarity_df, enumerate([1.0, 1.0, 0.3, 0.0, 0.0]))
