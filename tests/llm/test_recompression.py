"""Test substring deduplication against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as some

from stopclock.llm.hashing import mixed
from stopclock.llm.recompression import (
    remove_repeated_windows,
    window_anchors,
    window_signatures,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import remove_duplicate_windows
from tests.llm.made_up import (
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

WORD_LIST_STRATEGY = some.lists(some.integers(1, 5), max_size=40)


@search(deadline=None, database=None, derandomize=True, max_examples=300)
@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY.filter(len), WORD_LIST_STRATEGY)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    def get_anchor(words: list[int], start: int) -> tuple[int, int]:
        (anchor_hash,), (position,) = window_anchors(
            mixed(np.array(words, np.uint64)), np.array([start]), len(window)
        )
        return anchor_hash, position - start

    assert get_anchor(prefix + window + suffix, len(prefix)) == get_anchor(window, 0)


@search(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    some.lists(
        some.tuples(some.integers(1, 3), some.integers(1, 4)), min_size=1, max_size=40
    ),
    some.integers(1, 40),
)
def test_signatures_match_iff_windows_are_equal(runs, window_size):
    passage = [word for word, length in runs for _ in range(length)]
    words = [*passage, 1, *passage, 2, *passage[1:], *passage[::-1]]
    starts = np.arange(max(len(words) - window_size + 1, 0))
    signatures = list(
        map(
            tuple,
            window_signatures(mixed(np.array(words, np.uint64)), starts, window_size),
        )
    )
    windows = [tuple(words[start : start + window_size]) for start in starts]
    assert (
        len(set(signatures)) == len(set(windows)) == len(set(zip(signatures, windows)))
    )


def test_adjacent_windows_share_anchors():
    _, positions = window_anchors(
        mixed(np.arange(10_012, dtype=np.uint64)), np.arange(10_000), 13
    )
    assert len(set(positions)) < 4_500


@pytest.mark.parametrize("window", [2, 13, 50])
def test_removal_matches_brute_force(spark, window):
    shared_text = generate_text(1, 120)
    unique_words = [f"u{i}" for i in range(2 * window)]
    documents = [
        *make_edge_case_documents(),
        *(
            (
                i,
                f"{generate_text(i, i % 9)}\n{apply_random_edits(shared_text, i, i % 3)}",
            )
            for i in range(60)
        ),
        *((100 + i, generate_text(i, 150, vocabulary=4)) for i in range(30)),
        (200, " ".join(unique_words)),
        (201, "\t".join(unique_words[1 : 1 + window])),
        (202, " ".join(unique_words[window + 1 :])),
        (203, "la " * 60),
    ]
    result_df = remove_repeated_windows(make_corpus(spark, documents), window)
    assert_same_rows(
        result_df.drop("spans"), remove_duplicate_windows(documents, window)
    )


def test_words_with_polynomial_hash_collisions_stay_distinct(spark):
    word_a, word_b = (
        "".join(letters[i.bit_count() % 2] for i in range(16_384))
        for letters in ("ab", "ba")
    )
    result_df = remove_repeated_windows(
        make_corpus(
            spark, [(1, f"x {word_a} y"), (2, f"x {word_b} y"), (3, f"z x {word_a} y")]
        ),
        3,
    )
    assert_same_rows(
        result_df.select("doc_id", "spans"), [(1, []), (2, []), (3, [(1, 4)])]
    )


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, generate_text(1, 30))]])
def test_removal_is_noop_without_duplicates(spark, documents):
    result_df = remove_repeated_windows(make_corpus(spark, documents))
    assert_same_rows(result_df.drop("spans"), remove_duplicate_windows(documents, 13))
