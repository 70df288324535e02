"""Pure-Python reference implementations of the corpus operators, for small lists of ``(doc_id, text)``."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

Document = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(tuple(words), 5)
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    is_low_quality = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_low_quality,
    )


def remove_duplicate_windows(documents: list[Document], width: int) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, deduplicated text)`` for each document."""
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in documents:
        for window in (
            sliding_windows(tuple(split_words(text)), width)
            if doc_id is not None
            else ()
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in documents:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(tuple(words), width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + width))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results


def remove_repeated_bytes(documents: list[Document], width: int) -> list[tuple]:
    """Return ``(doc_id, n_bytes, removed spans, remaining bytes)`` for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, width)
    )
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if counts[window] > 1:
                removal_mask[start : start + width] = b"\1" * width
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                remaining_bytes,
            )
        )
    return results


def find_maximal_repeats(documents: list[Document], min_length: int) -> list[tuple]:
    """Return ``(length, sorted occurrences)`` for each repeat that cannot be extended left or right."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in documents:
        data = (text or "").encode()
        for start in range(len(data)):
            for stop in range(start + min_length, len(data) + 1):
                occurrences_by_substring[data[start:stop]].append(
                    (
                        doc_id,
                        start,
                        data[max(start - 1, 0) : start],
                        data[stop : stop + 1],
                    )
                )

    def is_maximal(adjacent_bytes: set[bytes]) -> bool:
        return len(adjacent_bytes) > 1 or b"" in adjacent_bytes

    return sorted(
        (len(substring), sorted(match[:2] for match in matches))
        for substring, matches in occurrences_by_substring.items()
        if len(matches) > 1
        and is_maximal({match[2] for match in matches})
        and is_maximal({match[3] for match in matches})
    )


def build_shingles(text: str | None, width: int = 5) -> frozenset:
    words = tuple(split_words(text))
    return frozenset(sliding_windows(words, min(width, len(words))))


def find_similar_pairs(
    documents: list[Document], threshold: str = "0.8"
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each document pair that meets the threshold, keyed by row indices."""
    shingle_sets = [build_shingles(text) for _, text in documents]
    min_similarity = Fraction(threshold)
    pairs = {}
    for i, j in combinations(range(len(shingle_sets)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and n_shared >= min_similarity * (
            n_union := len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            pairs[i, j] = n_shared / n_union
    return pairs


def cluster_near_duplicates(
    documents: list[Document], threshold: str = "0.8"
) -> list[tuple]:
    """Return ``(doc_id, class_id, n_links)`` for each document."""
    edges = find_similar_pairs(documents, threshold)
    clusters = [{row} for row in range(len(documents))]
    for i, j in edges:
        if clusters[i] is not clusters[j]:
            merged = clusters[i] | clusters[j]
            for row in merged:
                clusters[row] = merged
    ids = [doc_id for doc_id, _ in documents]
    degrees = Counter(row for pair in edges for row in pair)
    return [
        (
            doc_id,
            min(
                (ids[member] for member in clusters[row] if ids[member] is not None),
                default=None,
            ),
            degrees[row],
        )
        for row, doc_id in enumerate(ids)
    ]
