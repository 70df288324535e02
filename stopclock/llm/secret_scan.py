"""Secret detection using regex patterns and dataflow analysis of assigned literals.

Each task matches the base patterns and parses each text's assignments with constant folding.
Spark then scores each literal by the most sensitive variable name it flows into. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.assignments import parse_assignments
from stopclock.llm.batches import chunks
from stopclock.llm.columns import text_or_empty

# Span kinds, in tie-breaking order for spans with the same start.
KINDS = ("assign", "access", "hex", "literal")

# Maps each kind to (regex, capture group to check, minimum length of that group).
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# (regex, sensitivity) pairs, matched against a name's lowercased, space-joined words. The first match wins.
NAME_SENSITIVITIES = (
    (
        r"\bpublic\b|\b(?:file|path|dir|url|name|id|type|field|label|prompt|length|size|count|timeout|ttl|policy)$",
        0.0,
    ),
    (
        r"pass ?(?:word|phrase)|passwd|\bpwd\b|secret\b|token\b|credential|(?:api|access|private|signing) ?key",
        1.0,
    ),
    (
        r"\b(?:pass|pw|auth|authorization|bearer|salt|dsn)\b|(?:encryption|session|master|licen[cs]e) ?key",
        0.7,
    ),
    (r"\bkey$", 0.5),
)

# Placeholder values that examples and templates use instead of real secrets.
PLACEHOLDER_PATTERN = (
    r"(?is)^(?:[x*.#_-]+|change[ _-]?me|(?:your|my|example|dummy)[ _-].*|example|redacted|todo|none|null|true|false"
    r"|undefined|<.*>|\$\w+|\$?\{.*\}|%\(.*\)s)\z"
)

MIN_SECRET_LENGTH = 6
RANDOM_SECRET_LENGTH = 16

_NAME_WORD_PATTERN = r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+"
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_DATAFLOW_FIELDS = {
    "target": pa.string(),
    "sensitivity": pa.float64(),
    "length": pa.int32(),
}
_FEATURE_FIELDS = dict.fromkeys(("has_letter", "has_digit", "quoted"), pa.bool_())
_LEXER_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "matches": pa.list_(pa.struct({"kind": pa.string(), **_SPAN_FIELDS})),
        "literals": pa.list_(
            pa.struct(
                {
                    **_SPAN_FIELDS,
                    "value": pa.string(),
                    **_DATAFLOW_FIELDS,
                    **_FEATURE_FIELDS,
                }
            )
        ),
    }
)


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, with each finding's ``kind``, ``start``, ``end``, ``target`` and ``score``.

    Offsets are in code points, and ``end`` is exclusive. Base pattern matches score 1. A ``literal`` finding
    is a value that flows into a sensitive name, its ``target``, directly or through other variables, and
    scores at least ``min_score``. Spans may overlap, and are sorted by start and then by :data:`KINDS`.
    Ties between equally sensitive targets go to the longer value, and then to the earlier assignment.

    Null or empty text has no spans, and text length is unlimited. Rows are processed independently, so
    duplicate rows and null IDs are preserved, and empty input gives empty output. Other columns are ignored.
    """

    def build_span(
        kind: Column, finding: Column, target: Column, score: Column
    ) -> Column:
        kind_order = F.array_position(F.lit(list(KINDS)), kind).alias("order")
        return F.struct(
            finding.start, kind_order, finding.end, kind, target, score
        ).cast(
            "struct<start: int, order: bigint, end: int, kind: string, target: string, score: double>"
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    pattern_spans = F.transform(
        "matches", lambda match: build_span(match.kind, match, F.lit(None), F.lit(1.0))
    )
    literal_spans = F.transform(
        "literals",
        lambda literal: build_span(
            F.lit("literal"), literal, literal.target, _score_literal(literal)
        ),
    )
    sorted_spans = F.sort_array(
        F.concat(
            pattern_spans, F.filter(literal_spans, lambda span: span.score >= min_score)
        )
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("order"))
    return texts.mapInArrow(_lex_batches, from_arrow_schema(_LEXER_SCHEMA)).select(
        "doc_id", spans.alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable is to hold a secret, given its name in any case style."""
    words = " ".join(re.findall(_NAME_WORD_PATTERN, name)).lower()
    return next(
        (weight for pattern, weight in NAME_SENSITIVITIES if re.search(pattern, words)),
        0.0,
    )


def _score_literal(literal: Column) -> Column:
    """Score a literal as its target's sensitivity times the plausibility that the target's full value is a secret."""
    has_letter_and_digit = literal.has_letter & literal.has_digit
    # An unquoted word without digits is far more likely to be prose or a variable than a password.
    plausibility = (
        F.when(
            (literal["length"] < MIN_SECRET_LENGTH)
            | literal.value.rlike(PLACEHOLDER_PATTERN),
            0.0,
        )
        .when(has_letter_and_digit & (literal["length"] >= RANDOM_SECRET_LENGTH), 1.0)
        .when(has_letter_and_digit | literal.quoted, 0.8)
        .otherwise(0.4)
    )
    return literal.sensitivity * plausibility


class _FoldedConstant(NamedTuple):
    """Scoring features of a constant-folded value. The value is not stored, as its length could double with every line."""

    length: int
    has_letter: bool
    has_digit: bool
    quoted: bool

    @classmethod
    def of(cls, value: str, quoted: bool) -> _FoldedConstant:
        return cls(
            len(value),
            any(map(str.isalpha, value)),
            any(map(str.isdigit, value)),
            quoted,
        )

    @classmethod
    def joined(cls, parts: list[_FoldedConstant]) -> _FoldedConstant:
        lengths, *flags = zip(cls.of("", False), *parts)
        return cls(min(sum(lengths), RANDOM_SECRET_LENGTH), *map(any, flags))


def _lex_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = [
            text.decode(errors="replace")
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        findings = [list(_find_base_matches(text)) for text in texts], [
            list(_find_sensitive_literals(text)) for text in texts
        ]
        yield pa.record_batch([batch["doc_id"], *findings], schema=_LEXER_SCHEMA)


def _find_base_matches(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in BASE_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )


def _find_sensitive_literals(text: str) -> Iterator[tuple]:
    """Yield each literal that flows into a sensitive name. Constants are folded forward and targets propagated backward."""
    assignments = parse_assignments(text)
    constants = []
    for assignment in assignments:
        literal_constants = [
            _FoldedConstant.of(text[start:end], assignment.quoted)
            for start, end in assignment.literals
        ]
        constants.append(
            _FoldedConstant.joined(
                [
                    *literal_constants,
                    *(constants[index] for index in assignment.references),
                ]
            )
        )
    best_targets = [
        (score_name_sensitivity(assignment.name), constants[index], -index)
        for index, assignment in enumerate(assignments)
    ]
    for index, assignment in reversed(list(enumerate(assignments))):
        for ref_index in assignment.references:
            best_targets[ref_index] = max(best_targets[ref_index], best_targets[index])
        sensitivity, constant, neg_target_index = best_targets[index]
        if sensitivity:
            target_name = assignments[-neg_target_index].name
            yield from (
                (start, end, text[start:end], target_name, sensitivity, *constant)
                for start, end in assignment.literals
            )
