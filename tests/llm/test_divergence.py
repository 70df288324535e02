"""Tests for frequent terms and the source audit, using brute-force term counts as the reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stopclock.llm import divergence
from stopclock.llm.divergence import audit_sources
from stopclock.llm.iceberg import find_frequent_terms
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from tests.comparing import assert_same_rows, settings
from tests.llm.made_up import make_labelled_corpus, make_edge_case_documents


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_frequent_terms(rows: list[tuple], min_documents: int) -> list[tuple]:
    doc_freqs = Counter(
        (lang or "", term)
        for text, lang, _ in rows
        for term in set(extract_terms(text))
    )
    term_freqs = Counter(
        (lang or "", term) for text, lang, _ in rows for term in extract_terms(text)
    )
    return [
        (*key, count, term_freqs[key])
        for key, count in doc_freqs.items()
        if count >= min_documents
    ]


def expected_audit_rows(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    vocabulary = expected_frequent_terms(rows, min_documents)
    result = []
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_distribution(lang: str, term_counts: Counter) -> dict[bytes, int]:
        smoothed = {
            term: term_counts[term] + 5
            for term_lang, term, *_ in vocabulary
            if term_lang == lang
        }
        return {
            term: 1 + 10**9 * count // sum(smoothed.values())
            for term, count in smoothed.items()
        }

    for lang, source_counts in counts.items():
        source_dists = {
            name: compute_distribution(lang, term_counts)
            for name, term_counts in source_counts.items()
        }
        lang_dist = compute_distribution(lang, sum(source_counts.values(), Counter()))
        for source, dist in source_dists.items():
            pairs = [
                (
                    -sum(
                        abs(dist[term] - source_dists[other][term])
                        for term in lang_dist
                    ),
                    other,
                )
                for other in source_dists
                if other != source
            ]
            overrepresented = (
                term
                for term in lang_dist
                if source_counts[source][term] and dist[term] > lang_dist[term]
            )
            terms = [
                (lang_dist[term] - dist[term], term.decode())
                for term in overrepresented
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                result += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return synthetic texts whose terms share long prefixes, plus edge-case documents.

    Languages and sources include null and empty values, and some sources are non-ASCII.
    """
    rng = random.Random(3)
    terms = [
        "".join(rng.choices("aBé日", [8, 2, 1, 1], k=rng.randrange(1, 12)))
        for _ in range(150)
    ] + ["z" * 70]
    texts = [
        rng.choice(" 7_\x00").join(rng.choices(terms, k=rng.randrange(30)))
        for _ in range(200)
    ]
    texts += [text for _, text in make_edge_case_documents()]
    sources = [None, "", "𝄞", "￿", *"abcde", *["hot"] * 5]
    labelled_rows = [
        (text, rng.choice(["en", "en", "", None]), rng.choice(sources))
        for text in texts
    ]
    return [
        *labelled_rows,
        *labelled_rows[:5],
        (None, "en", "silent"),
        ("1", "en", "mute"),
        ("rare", "xx", "a"),
        ("", "xx", "b"),
    ]


@pytest.mark.parametrize("first_width", [1, 4])
def test_prefix_refinement_returns_exactly_the_frequent_terms(spark, rows, first_width):
    assert_same_rows(
        find_frequent_terms(make_labelled_corpus(spark, rows), 8, first_width),
        expected_frequent_terms(rows, 8),
    )


def test_prefixes_are_counted_once_per_document_and_pruned_with_their_terms(
    spark, monkeypatch
):
    prefixes_by_level = []
    original_of_keys = LookupTable.of_keys
    monkeypatch.setattr(
        LookupTable,
        "of_keys",
        lambda df, keys: prefixes_by_level.append(df.collect())
        or original_of_keys(df, keys),
    )
    rows = [("abca abcb abcc xyza", "en"), ("xyzb", "en")]
    assert find_frequent_terms(
        make_labelled_corpus(spark, rows), 2, first_width=3
    ).isEmpty()
    assert [
        [(row.prefix, row.n_documents) for row in level] for level in prefixes_by_level
    ] == [[(b"xyz", 2)], []]


def test_audit_matches_brute_force(spark, rows):
    assert_same_rows(
        audit_sources(make_labelled_corpus(spark, rows), 8, top_terms=10),
        expected_audit_rows(rows, 8, 10),
    )


def test_audit_matches_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(divergence, "SOURCES_PER_BAND", 3)
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", 2)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert_same_rows(
            audit_sources(make_labelled_corpus(spark, rows), 14),
            expected_audit_rows(rows, 14, 50),
        )


@pytest.mark.parametrize("nothing", [[], [(None, None, None)]])
def test_audit_returns_no_rows_for_empty_or_all_null_input(spark, nothing):
    assert audit_sources(make_labelled_corpus(spark, nothing)).isEmpty()
