"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

No text is shuffled. Spark splits the texts into words, and each task dictionary-encodes every block
of texts into a single row. Spark then folds the ranked merges over the bytes of each distinct word,
looking up pairs in a literal map, and concatenates the token ids of each text.

Common words appear in every block. To avoid merging them repeatedly, the words of a sample are encoded
first, in the same way, into a bounded *lexicon*. The lexicon is only a cache and never changes the output.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.batches import RaggedArray
from stopclock.llm.columns import constant, text_or_empty
from stopclock.llm.packs import pack_records, unpack_records
from stopclock.llm.scratch import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    trigger_driver_cleanup,
    temporary_table,
)

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_SIZE = 2_000_000

# The fold is quadratic in word length, so longer words are merged beforehand with a heap.
MAX_FOLDED_BYTES = 512

# The lexicon is broadcast. Its words and token ids take about 12 MB serialized and at most 130 MB deserialized.
LEXICON_SAMPLE_BYTES = 100 * 1024**2
MAX_LEXICON_WORDS = 1_000_000
MAX_LEXICON_WORD_BYTES = 24

# Arrow batches are added to a block until it reaches this many words.
WORDS_PER_BLOCK = 250_000

_BUCKET_STRIDE = 1021
# A block's distinct words share one index: already encoded words first, then the rest as per-byte token ids.
_INDEXED_BLOCK_SCHEMA = pa.schema(
    {
        "known": pa.list_(pa.list_(pa.int32())),
        "unmerged": pa.list_(pa.list_(pa.int32())),
        "doc_ids": pa.list_(pa.int64()),
        "texts": pa.list_(pa.list_(pa.int32())),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Byte pieces with their merge ranks, and the Java regex for pre-tokenization. Ranks double as token ids."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a piece for each of the 256 bytes."
            )
        if min(self.ranks.values()) < 0 or self.size > MAX_VOCABULARY_SIZE:
            raise ValueError(f"Ranks must lie from 0 to below {MAX_VOCABULARY_SIZE}.")

    @classmethod
    def read(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 piece and its rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in entries}, pattern
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return max(self.ranks.values()) + 1


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sample_bytes: int = LEXICON_SAMPLE_BYTES,
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``, without special tokens.

    A word in the vocabulary becomes a single token. In other words, the lowest-ranked adjacent pair
    (leftmost on ties) is merged repeatedly until no pair has a rank. Null or empty text yields no
    tokens, and texts and words may be of any length. Rows are processed independently, so duplicate rows
    and null ids are preserved. Other columns are ignored. ``documents`` is scanned three times: to measure
    its size, to sample up to roughly ``sample_bytes`` of text for the lexicon, and to compute the result.

    If the session has no Arrow batch size configured, a small one is set and left in place because the result is lazy.
    """
    conf = documents.sparkSession.conf
    conf.set(
        ARROW_BATCH_SETTING, conf.get(ARROW_BATCH_SETTING, None) or ARROW_BATCH_BYTES
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    words = F.regexp_extract_all("text", F.lit(_to_java_pattern(vocabulary.pattern)), 0)
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sampled = texts.sample(min(1.0, sample_bytes / corpus_bytes), seed=0).select(
        F.explode(words).alias("word")
    )
    rank_map = _build_rank_map(documents.sparkSession, vocabulary)
    lexicon = _lexicon(sampled, vocabulary, rank_map)
    trigger_driver_cleanup(documents.sparkSession)
    return _encode_words(
        texts.select("doc_id", words.alias("words")), vocabulary, rank_map, lexicon
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; null or unknown ids are skipped."""
    pieces = [b""] * vocabulary.size
    for piece, rank in vocabulary.ranks.items():
        pieces[rank] = piece
    return decode_tokens(token_ids, pieces)


def decode_tokens(token_ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Look up the byte piece for each token id and concatenate the results."""
    # Spark can only concatenate strings in linear time. It does not validate them, so they need not be UTF-8.
    pieces_by_id = constant(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token_id: F.get(pieces_by_id, token_id)), ""
    ).cast("binary")


def _lexicon(
    sampled: DataFrame, vocabulary: Vocabulary, rank_map: Column
) -> Broadcast[list[bytes]]:
    """Encode the distinct words of a sample and broadcast them with their token ids as serialized batches."""
    common_words = (
        sampled.where(F.octet_length("word") <= MAX_LEXICON_WORD_BYTES)
        .distinct()
        .limit(MAX_LEXICON_WORDS)
    )
    sc = sampled.sparkSession.sparkContext
    single_word_docs = common_words.repartition(sc.defaultParallelism).selectExpr(
        "0L AS doc_id", "array(word) AS words"
    )
    # Spark regenerates the plan description after each shuffle, so keep shuffles out of plans with large literals.
    with temporary_table(single_word_docs) as words, temporary_table(
        _encode_words(words, vocabulary, rank_map)
    ) as encoded:
        entries = encoded.select(
            decode("token_ids", vocabulary).alias("word"), "token_ids"
        )
        return sc.broadcast(
            [
                bytes(row.pack)
                for row in entries.mapInArrow(
                    _serialize_batches, "pack binary"
                ).collect()
            ]
        )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"pack": [pack_records(pa.table(batch))]}) for batch in batches
    )


def _encode_words(
    pretokenized: DataFrame,
    vocabulary: Vocabulary,
    rank_map: Column,
    common: Broadcast[list[bytes]] | None = None,
) -> DataFrame:
    """Encode rows of ``doc_id`` and ``words`` into ``doc_id`` and ``token_ids``."""

    def assemble_documents(tokens_by_word: Column) -> Column:
        def assemble_document(doc_id: Column, word_indices: Column) -> Column:
            token_ids = F.flatten(
                F.transform(word_indices, lambda index: tokens_by_word[index])
            )
            return F.struct(doc_id.alias("doc_id"), token_ids.alias("token_ids"))

        return F.zip_with("doc_ids", "texts", assemble_document)

    index_words = partial(_index_words, ranks=vocabulary.ranks, common=common)
    blocks = pretokenized.mapInArrow(
        index_words, from_arrow_schema(_INDEXED_BLOCK_SCHEMA)
    ).withColumn("ranks", rank_map)
    merged = F.transform(
        "unmerged", lambda word: _fold_merges(word, F.col("ranks"), vocabulary.size)
    )
    return blocks.select(
        F.inline(_bind_once(F.concat("known", merged), assemble_documents))
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once via the finish function of an empty ``aggregate``.

    A single-element ``transform`` would also work, but it copies its result and recomputes its type on every call.
    """
    return F.aggregate(
        F.array().cast("array<int>"), value, lambda acc, _: acc, lambda acc: body(acc)
    )


@cache
def _to_java_pattern(pattern: str) -> str:
    """Extend the pattern to match Unicode whitespace, and letters and numbers newer than the JVM's Unicode version."""
    for category in "LN":
        runs = groupby(
            range(sys.maxunicode + 1),
            lambda code_point: unicodedata.category(chr(code_point))[0] == category,
        )
        ranges = "".join(
            rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}"
            for run in (list(run) for in_category, run in runs if in_category)
        )
        pattern = pattern.replace(
            rf"\p{{{category}}}", rf"[\p{{{category}}}[\p{{Cn}}&&[{ranges}]]]"
        )
    return f"(?U){pattern}"


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Map each mergeable pair of token ids to the merged piece's rank minus the vocabulary size.

    Spark map lookups are linear scans, so the literal is split into one small map per bucket. The
    bucket and the left id together determine the right id, so the left id alone is the key.

    The literal is passed as a scalar subquery over a one-row table. Inlining it in an expression would
    add megabytes to the plan description, which the driver retains for every query.
    """
    ranks, size = vocabulary.ranks, vocabulary.size
    buckets: list[dict[int, int]] = [{} for _ in range(size)]
    for piece, rank in ranks.items():
        for split_pos in range(1, len(piece)):
            left = ranks.get(piece[:split_pos])
            right = ranks.get(piece[split_pos:])
            if left is not None and right is not None:
                buckets[(left * _BUCKET_STRIDE + right) % size][left] = rank - size
    literal = pa.array(
        [[list(bucket.items()) for bucket in buckets]],
        pa.list_(pa.map_(pa.int32(), pa.int32())),
    )
    return spark.createDataFrame(pa.table({"rank_map": literal})).scalar()


def _fold_merges(word: Column, rank_map: Column, size: int) -> Column:
    """Return a word's token ids after all merges. Each fold step applies the lowest-ranked remaining merge.

    The state interleaves token ids with *pair ranks*: the rank map entry for each adjacent pair, or
    null. Entries are negative, so the minimum of the state is the next pair to merge, and each merge
    only needs to look up the two neighbouring pair ranks.
    """

    def get_pair_rank(left: Column, right: Column) -> Column:
        return rank_map[(left * _BUCKET_STRIDE + right) % size][left]

    def merge_at(state: Column, merged_id: Column, pos: Column) -> Column:
        middle = F.array(
            get_pair_rank(F.get(state, pos - 4), merged_id),
            merged_id,
            get_pair_rank(merged_id, F.get(state, pos + 2)),
        )
        return F.concat(
            F.slice(state, 1, pos - 3), middle, F.slice(state, pos + 3, F.size(state))
        )

    def step(state: Column, _: Column) -> Column:
        def merge(min_rank: Column) -> Column:
            pos = F.array_position(state, min_rank).cast("int")
            return F.when(min_rank >= 0, state).otherwise(
                _bind_once(pos, partial(merge_at, state, min_rank + size))
            )

        return _bind_once(F.array_min(state), merge)

    interleaved = F.transform(
        word,
        lambda byte, index: F.array(get_pair_rank(F.get(word, index - 1), byte), byte),
    )
    return F.aggregate(
        word, F.flatten(interleaved), step, lambda state: F.array_compact(state)
    )


def _index_words(
    batches: Iterator[pa.RecordBatch],
    ranks: Mapping[bytes, int],
    common: Broadcast[list[bytes]] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, holding its distinct words and each text as indices into them."""
    piece_ids = pa.array(([rank] for rank in ranks.values()), pa.list_(pa.int32()))
    lexicon = pa.table({"word": list(ranks), "token_ids": piece_ids})
    if common and common.value:
        lexicon = pa.concat_tables(
            [lexicon, unpack_records(common.value).cast(lexicon.schema)]
        ).combine_chunks()
    for doc_ids, texts, distinct_words in _iter_word_blocks(batches):
        order, known, unmerged = _partition_words(distinct_words, ranks, lexicon)
        # The hash tables have been freed, but Arrow's pool would hold their memory while Spark runs the merges.
        pa.default_memory_pool().release_unused()
        word_indices = RaggedArray(
            np.argsort(order).astype(np.int32)[texts.values], texts.offsets
        ).to_arrow()
        columns = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in (known, unmerged, doc_ids, word_indices)
        ]
        yield pa.record_batch(columns, schema=_INDEXED_BLOCK_SCHEMA)


def _iter_word_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, RaggedArray, pa.Array]]:
    """Yield each block's document ids, its texts as word indices, and its distinct words."""
    while True:
        parts, size = [], 0
        while size < WORDS_PER_BLOCK and (batch := next(batches, None)) is not None:
            words = batch["words"].flatten().dictionary_encode()
            # Copy the ids, because referencing the column would keep the whole batch in memory.
            parts.append(
                (
                    pa.concat_arrays([batch["doc_id"]]),
                    batch["words"].value_lengths().to_numpy(),
                    words,
                )
            )
            size += len(words) + len(batch)
        if not parts:
            return
        doc_ids, lengths, word_chunks = zip(*parts)
        words = pa.chunked_array(word_chunks).unify_dictionaries().combine_chunks()
        texts = RaggedArray.of_lengths(
            words.indices.to_numpy(), np.concatenate(lengths)
        )
        yield pa.concat_arrays(doc_ids), texts, words.dictionary.cast(pa.binary())


def _partition_words(
    words: pa.Array, ranks: Mapping[bytes, int], lexicon: pa.Table
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the new word order, token ids for words in the lexicon or too long to fold, and byte ids for the rest."""
    # Build the hash table on the block, which has fewer words than the lexicon. Misses are written to the last slot.
    lexicon_indices = np.full(len(words) + 1, -1, np.int32)
    lexicon_indices[pc.index_in(lexicon["word"], words).fill_null(-1).to_numpy()] = (
        np.arange(len(lexicon))
    )
    in_lexicon = lexicon_indices[:-1] >= 0
    too_long = ~in_lexicon & (pc.binary_length(words).to_numpy() > MAX_FOLDED_BYTES)
    cached_ids = (
        lexicon["token_ids"].take(lexicon_indices[:-1][in_lexicon]).combine_chunks()
    )
    long_word_ids = pa.array(
        [_merge_by_heap(word, ranks) for word in words.filter(too_long).tolist()],
        cached_ids.type,
    )

    unmerged = RaggedArray.of_bytes(words.filter(~in_lexicon & ~too_long))
    byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    order = np.concatenate(
        [
            np.flatnonzero(mask)
            for mask in (in_lexicon, too_long, ~in_lexicon & ~too_long)
        ]
    )
    return (
        order,
        pa.concat_arrays([cached_ids, long_word_ids]),
        RaggedArray(byte_to_id[unmerged.values], unmerged.offsets).to_arrow(),
    )


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as :func:`_fold_merges`, in the same order, in O(n log n) time."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (
                rank := ranks.get(
                    word[start_by_stop[boundary] : stop_by_start[boundary]]
                )
            )
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_stop[boundary], stop_by_start[boundary])
            )

    for boundary in range(1, len(word)):
        push_pair(boundary)
    while heap:
        _, start, stop = heapq.heappop(heap)
        boundary = stop_by_start.get(start)
        if stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
