"""Test maximal repeat detection and removal against a brute-force reference."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from stopclock.llm import repeat_starts, suffix_array
from stopclock.llm.repeat_starts import RepeatLengths
from stopclock.llm.suffix_array import Repeats
from tests.comparing import assert_same_rows, settings
from tests.llm.brute_force import find_maximal_repeats, remove_repeated_bytes
from tests.llm.made_up import (
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.test_query_plans import get_physical_plan
from tests.watching import watched_writes

MANY_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": "23"}


def assert_removal_matches_reference(spark, repeats: Repeats, documents: list) -> None:
    rows = repeats.cut(make_corpus(spark, documents)).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(retained))
        for doc_id, n_bytes, spans, retained in rows
    ]
    assert_same_rows(
        actual, remove_repeated_bytes(documents, repeats.lengths.min_length)
    )


def collect_repeat_groups(repeats: Repeats) -> list[tuple]:
    groups = defaultdict(list)
    for row in repeats.groups().collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.position)
        )
    assert all(count == len(occurrences) for (*_, count), occurrences in groups.items())
    return sorted((key[1], sorted(occurrences)) for key, occurrences in groups.items())


def generate_overlapping_texts(
    seed: int, count: int, length: int
) -> list[tuple[int, str]]:
    """Build small-alphabet texts from substrings of earlier ones, so that repeats nest and overlap."""
    rng = random.Random(seed)
    texts = ["abaabbbabbaaabab"]
    for _ in range(count):
        text = ""
        while len(text) < length:
            source = rng.choice(texts)
            text += source[rng.randrange(len(source)) :][
                : rng.randrange(length)
            ] + rng.choice("abc")
        texts.append(text[:length])
    return list(enumerate([*texts, "a" * 40, "ab" * 20, texts[-1]]))


def test_groups_list_all_occurrences_of_maximal_repeats(spark):
    documents = generate_overlapping_texts(1, 30, 60)
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        repeats = Repeats.find(make_corpus(spark, documents), RepeatLengths(9, 100))
    assert collect_repeat_groups(repeats) == find_maximal_repeats(documents, 9)
    assert_removal_matches_reference(spark, repeats, documents)


def test_long_repeats_with_common_prefix_form_separate_groups(spark):
    text = generate_text(1, 6000, vocabulary=10**18)[:50_000]
    repeats = Repeats.find(
        make_corpus(spark, [(1, text), (2, f"<{text}>"), (3, text[:2000])])
    )
    assert collect_repeat_groups(repeats) == [
        (2000, [(1, 0), (2, 1), (3, 0)]),
        (50_000, [(1, 0), (2, 1)]),
    ]


def test_groups_exceeding_suffix_length_have_exact_lengths_and_occurrences(spark):
    text = generate_text(5, 60)
    pass_boundary_docs = [
        (length, text[:length]) for length in (17, 18, 19, 35, 36, 37, 72)
    ]
    documents = [
        *generate_overlapping_texts(3, 12, 100),
        *pass_boundary_docs,
        *[(200, text[:100])] * 2,
        (201, "é" * 50),
    ]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        actual = collect_repeat_groups(
            Repeats.find(make_corpus(spark, documents), RepeatLengths(9, 18))
        )
    assert actual == find_maximal_repeats(documents, 9)


@pytest.mark.parametrize("sorted_contexts", [2, 1000])
def test_repeats_exceeding_suffix_length_are_fully_removed(
    spark, monkeypatch, sorted_contexts
):
    monkeypatch.setattr(repeat_starts, "MAX_SORTED_CONTEXTS", sorted_contexts)
    rng = random.Random(4)
    text = generate_text(4, 3000)
    substrings = [
        text[start : start + rng.randrange(15, 400)]
        for start in rng.choices(range(len(text)), k=40)
    ]
    documents = [
        *generate_overlapping_texts(2, 10, 300),
        *enumerate([text, *substrings], 100),
    ]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        repeats = Repeats.find(make_corpus(spark, documents), RepeatLengths(24, 60))
    assert_removal_matches_reference(spark, repeats, documents)


def test_removal_handles_edge_cases_and_high_frequency_passage(spark):
    shared_text = generate_text(1, 300)
    unique_text = generate_text(2, 400, vocabulary=10**9)
    documents = [
        *make_edge_case_documents(),
        *(
            (
                i,
                f"{generate_text(i, i % 9)}\n{apply_random_edits(shared_text, i, i % 3)}",
            )
            for i in range(90)
        ),
        (200, unique_text),
        (201, f"<{unique_text[100:300]}>"),
        (202, f"<{unique_text[400:599]}>"),
        (203, unique_text[-100:]),
    ]
    repeats = Repeats.find(make_corpus(spark, documents))
    assert_removal_matches_reference(spark, repeats, documents)


def test_identical_suffixes_are_distributed_across_blocks(spark):
    repeats = Repeats.find(
        make_corpus(spark, [(doc_id, generate_text(1, 80)) for doc_id in range(400)])
    )
    leaf_counts = [
        count
        for _, count in repeats.tree.filter("leaf IS NOT NULL")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert sum(leaf_counts) == 400 and max(leaf_counts) < 100
    assert_same_rows(
        repeats.groups().groupBy("length", "n_occurrences").count(),
        [(len(generate_text(1, 80)), 400, 400)],
    )


def test_removal_preserves_utf8_boundaries_and_all_columns(spark):
    passage = generate_text(1, 80)
    documents_df = make_corpus(
        spark,
        [
            (1, f"aé{passage}éb"),
            (2, f"c©{passage}èd"),
            (3, passage),
            (4, None),
            (None, ""),
        ],
    )
    expected_df = make_corpus(spark, [(1, "ab"), (2, "cd"), (4, None), (None, "")])
    deduplicated_df = Repeats.find(documents_df).remove_from(documents_df)
    assert get_physical_plan(deduplicated_df).count("ArrowEvalPython") == 1
    assert_same_rows(deduplicated_df, expected_df)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, generate_text(1, 300))]])
def test_removal_is_noop_without_repeats(spark, documents):
    assert_removal_matches_reference(
        spark, Repeats.find(make_corpus(spark, documents)), documents
    )


def test_occurrences_of_nested_repeats_are_neither_stored_nor_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "LEAVES_PER_TILE", 4)
    text = generate_text(6, 30)
    documents = [(length, text[:length]) for length in range(9, 34)]
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), watched_writes() as writes:
        groups_df = Repeats.find(
            make_corpus(spark, documents), RepeatLengths(9, 18)
        ).groups()
    expected = [
        (length, len(occurrences), *occurrence)
        for length, occurrences in find_maximal_repeats(documents, 9)
        for occurrence in occurrences
    ]
    assert "inline(" in get_physical_plan(groups_df).split("Exchange")[0]
    assert_same_rows(groups_df.drop("repeat_id"), expected)
    assert not any({"repeat_id", "doc_id"} <= set(write.columns) for write in writes)
