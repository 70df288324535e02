"""Tests for phrase counts and collocations, using brute-force n-gram counts as the reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stopclock.llm import packs, phrase_graph
from stopclock.llm.collocations import find_collocations, rank_phrases
from stopclock.llm.phrase_graph import PhraseGraph, extract_language
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_labelled_corpus, make_edge_case_documents, table


def count_phrases(rows: list[tuple], longest: int = 4) -> Counter:
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            phrases = (
                words[start : start + size]
                for size in range(1, longest + 1)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *phrase)
                for phrase in [*phrases, *[[]] * len(words)]
            )
    return counts


def expected_top_phrases(
    rows: list[tuple], min_count: int, per_language: int
) -> list[tuple]:
    counts = count_phrases(rows)
    candidates = [
        gram for gram, count in counts.items() if count >= min_count and len(gram) > 2
    ]
    subgrams = (
        (gram, (gram[0], *gram[start : start + size]))
        for gram in candidates
        for size in (2, 3)
        for start in (1, 2, 3)
    )
    subsumed = {
        subgram
        for gram, subgram in subgrams
        if subgram != gram and 100 * counts[gram] >= 80 * counts[subgram]
    }
    scored = []
    for lang, *words in set(candidates) - subsumed:
        freq = counts[lang, *words]
        splits = [
            (counts[lang, *words[:i]], counts[lang, *words[i:]])
            for i in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * freq // sum(split_counts), i, *split_counts)
            for i, split_counts in enumerate(splits)
        )
        scored.append((lang, -score, -freq, " ".join(words).encode(), left, right))
    ranks, ranked = Counter(), []
    for lang, score, freq, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -freq,
                left,
                right,
                counts[(lang,)],
                -score,
            )
        )
    return [row for row in ranked if row[1] <= per_language]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return synthetic texts with fixed phrases and one hot bigram, plus edge-case documents.

    Language codes include null, empty and non-ASCII values.
    """
    rng = random.Random(5)
    fragments = ["of the"] * 12 + [
        "New York",
        "new york city",
        "a b c d e f g",
        "É é",
        "￿ 𝄞",
        "𝄞 ￿",
        ".",
        "?!",
    ]
    fragments += [",", "\t", "\r\n", *(f"w{i}" for i in range(25))]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    langs = ["en", "en", "und", None, "", "zh 日"]
    return [
        (text, rng.choice(langs))
        for text in [*texts, *(text for _, text in make_edge_case_documents())]
    ]


@pytest.mark.parametrize("longest", [2, 4])
def test_graph_counts_match_brute_force_with_small_blocks_hot_bigrams_and_low_fan_out(
    spark, monkeypatch, rows, longest
):
    monkeypatch.setattr(phrase_graph, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(phrase_graph, "MIN_CROWD", 2)
    monkeypatch.setattr(packs, "FAN_OUT", 4)
    graph = PhraseGraph.of(make_labelled_corpus(spark, rows), longest, min_count=3)
    frequent = (
        (gram, count)
        for gram, count in count_phrases(rows, longest).items()
        if count >= 3
    )
    expected = [
        (" ".join([lang.encode().hex().upper(), *words]), len(words), count)
        for (lang, *words), count in frequent
    ]
    assert_same_rows(graph.counts(), expected)


def test_collocations_match_brute_force(spark, rows):
    expected = expected_top_phrases(rows, min_count=4, per_language=60)
    assert max(row[1] for row in expected) == 60
    assert_same_rows(
        find_collocations(
            make_labelled_corpus(spark, rows), min_count=4, per_language=60
        ),
        expected,
    )


def test_paths_split_where_flow_enters_or_exits(spark):
    words = list("abcdefghijklmnopq")
    rows = [(" ".join(words), "en")] * 2 + [("j k l", "en")]
    paths_df = PhraseGraph.of(
        make_labelled_corpus(spark, rows), min_count=2
    ).paths.select(extract_language("tag"), "words", "count")
    assert_same_rows(paths_df, [("en", words[:12], 2), ("en", words[9:], 2)])


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 2**60
    left = 2**62 + 1
    right = 2**62 + 2**61 - 1
    counts = [("", 0, 2**63 - 1), (" a", 1, left), (" b", 1, right), (" a b", 2, freq)]
    ranked_df = rank_phrases(
        table(spark, counts, gram="string", n_words="int32", count="int64"), 80, 10
    )
    assert_same_rows(ranked_df, [("", 1, "a b", freq, left, right, 2**63 - 1, 600_000)])


@pytest.mark.parametrize("nothing", [[], [(None, None), ("", "en"), (". .", "en")]])
def test_corpus_without_words_returns_no_collocations(spark, nothing):
    assert find_collocations(
        make_labelled_corpus(spark, nothing), min_count=1
    ).isEmpty()
