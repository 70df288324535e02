"""Licence detection for the files in a collection of source repositories.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors of unigrams and bigrams.
A passage is skipped only if an upper bound on its similarity rules out a match. A file without its own
notice inherits from the licence file in its nearest ancestor directory, which is found by joining
directories with their ancestors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.llm.columns import null_safe_join_key, let, text_or_empty
from stopclock.llm.licence_templates import ALL_RIGHTS_RESERVED, default_templates
from stopclock.operators.layout import repartition_by_keys, union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.workspace import materialize

MIN_COSINE = 0.7
# The SPDX value for a licence that could not be identified.
UNRECOGNISED = "NOASSERTION"

# Similarities are rounded, so only prune when the bound is below the threshold by more than the rounding error.
_BOUND_MARGIN = 1e-6

# A dot in a licence file name may start a version number or a document extension, but not a source code extension.
_LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d[^/.]*)*)?(\.(txt|md|rst|html|lesser|lib|mit|bsd|apache))?$"

# Markers that distinguish similar licence texts: family names, variants and version numbers.
_FAMILY_PATTERN = r"\b(?:apache|mozilla|mit|isc|bsd)\b"
_VARIANT_PATTERN = r"\b(?:affero|lesser|library(?= general)|nc|nd|sa|noncommercial|noderivatives|sharealike)\b"
_VERSION_PATTERN = r"(?<=version |v)\d(?:\.\d)?\b|(?<![\d.])\d(?:\.\d\b|(?= clause))"

_SPDX_TERM_PATTERN = r"\(*[\w.+-]*[\w+]\)*"
_SPDX_LINE_PATTERN = rf"SPDX-License-Identifier:[ \t]*({_SPDX_TERM_PATTERN}(?: (?:OR|AND|WITH) {_SPDX_TERM_PATTERN})*+)"
_GENERIC_NOTICE_PATTERN = r"(?i)\blicen[cs]ed under\b|\b(?:released|distributed) under\b[^\n]{0,80}\blicen[cs]e\b"
_LICENCE_REFERENCE_PATTERN = (
    r"\b(?i:see|in|under)\W+(?:(?i:the|file)\W+){0,2}(?:LICEN[CS]E|COPYING)\b"
)
_SENTENCE_END_PATTERN = r"\n|[.!?] "
# A line without letters or digits ends a paragraph, even inside a comment. Only a blank line ends a header.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_HEADER_END_PATTERN = r"\n[ \t\r]*\n"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the licence of each file, given ``doc_id``, ``repository``, ``path`` and ``text`` columns.

    Returns ``doc_id``, ``repository``, ``path``, ``licence``, its ``cosine``, ``origin`` (``own``,
    ``inherited`` or ``none``) and ``declared_in``, the path of the file that declares it. ``templates``
    are ``(licence, text)`` pairs and default to those of common public licences.

    The full text and every header, paragraph and sentence are compared, regardless of position. Each
    passage is assigned its nearest template if it reaches ``min_cosine``, and the passage with the most
    matching text determines the licence, so "All rights reserved" above a BSD licence does not override
    it. Ties go to the licence that sorts first. A licence file that matches nothing is ``NOASSERTION``,
    and is inherited as such. Multiple licence files in one directory are combined with ``AND``.

    A notice that resembles a template but names a different family, variant or version is also
    ``NOASSERTION``, as is a generic notice such as "licensed under" that matches no template. An SPDX
    expression is returned verbatim, with a null cosine unless it matches a template. A file that names no
    known licence and references a licence file inherits a licence if one is available.

    A null text is treated as empty, and a null repository as a repository of its own. A row with a null path
    neither inherits nor provides a licence. Duplicate rows are preserved. Other columns are ignored.
    """
    templates = default_templates() if templates is None else templates
    idf_lookup, postings = _build_template_index(files, templates)
    unseen_idf = 1 + math.log(1 + len(templates))
    passages = _extract_candidate_notices(
        text_or_empty(),
        postings.table.collect(),
        unseen_idf,
        min_cosine - _BOUND_MARGIN,
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    parsed = materialize(
        files.select(
            "doc_id",
            "repository",
            "path",
            null_safe_join_key(F.col("repository")).alias("tree"),
            F.regexp_replace(F.array_join(path_parts, "/"), "[^/]*+$", "").alias(
                "directory"
            ),
            passages.alias("passages"),
            F.nullif(F.regexp_extract("text", _SPDX_LINE_PATTERN, 1), F.lit("")).alias(
                "expression"
            ),
            _matches_with_prefilter(_GENERIC_NOTICE_PATTERN, "under", "UNDER").alias(
                "has_notice"
            ),
            _matches_with_prefilter(
                _LICENCE_REFERENCE_PATTERN, "LICEN", "COPYING"
            ).alias("has_pointer"),
        )
    )
    # Most notices are copies of a few texts, so deduplicate the passage lists and score each one once.
    has_passages = F.size("passages") > 0
    candidates = parsed.filter(has_passages).withColumn(
        "text_id", F.sha2(F.to_json("passages"), 256)
    )
    texts = candidates.select("text_id", "passages").dropDuplicates(["text_id"])
    best_matches = _find_best_matches(
        texts, idf_lookup, postings, unseen_idf, min_cosine
    )
    matched = (
        LookupTable.of_computed(best_matches, ["text_id"])
        .join(candidates.drop("passages"), "left")
        .drop("text_id")
    )
    scanned = union_by_name([matched, parsed.filter(~has_passages).drop("passages")])
    is_licence_file = text_or_empty("path").rlike(_LICENCE_FILE_PATTERN)
    declared_licence = F.coalesce(
        "expression",
        "licence",
        F.when(is_licence_file | F.col("has_notice"), UNRECOGNISED),
    )
    is_template_match = (declared_licence == F.col("licence")) & (
        declared_licence != UNRECOGNISED
    )
    file_licences = scanned.withColumns(
        {
            "licence": declared_licence,
            "cosine": F.when(is_template_match, F.col("cosine")),
        }
    )

    should_inherit = (
        F.col("licence").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
        & F.col("has_pointer")
        & ~is_licence_file
    )
    has_own_licence = F.col("licence").isNotNull() & ~(
        should_inherit & F.col("inherited").isNotNull()
    )
    origin = (
        F.when(has_own_licence, "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        _find_nearest_licence_files(file_licences)
        .join(file_licences, "left")
        .select(
            "doc_id",
            "repository",
            "path",
            F.when(has_own_licence, F.col("licence"))
            .otherwise(F.col("inherited"))
            .alias("licence"),
            F.when(has_own_licence, F.col("cosine"))
            .otherwise(F.col("inherited_cosine"))
            .alias("cosine"),
            origin.alias("origin"),
            F.when(has_own_licence, F.col("path"))
            .otherwise(F.col("licence_file"))
            .alias("declared_in"),
        )
    )


def _matches_with_prefilter(pattern: str, *substrings: str) -> Column:
    """Check whether ``text`` contains one of ``substrings`` (a much cheaper prefilter) and matches ``pattern``."""
    text = text_or_empty()
    return reduce(or_, map(text.contains, substrings)) & text.rlike(pattern)


def _extract_licence_markers(text: Column) -> Column:
    """Extract a text's licence ``variants`` and ``marks`` (families and versions, with 2.0 normalized to 2)."""

    def extract_markers(normalized: Column) -> Column:
        markers = F.regexp_extract_all(
            normalized, F.lit(f"{_FAMILY_PATTERN}|{_VERSION_PATTERN}"), 0
        )
        return F.struct(
            F.array_distinct(
                F.transform(markers, lambda marker: F.replace(marker, F.lit(".0")))
            ).alias("marks"),
            F.sort_array(
                F.array_distinct(
                    F.regexp_extract_all(normalized, F.lit(_VARIANT_PATTERN), 0)
                )
            ).alias("variants"),
        )

    return let(F.regexp_replace(F.lower(text), "[^a-z0-9.]+", " "), extract_markers)


def _extract_candidate_notices(
    text: Column, index: Sequence[Row], unseen_idf: float, least: float
) -> Column:
    """Split a text into distinct passages, pruning those that cannot reach similarity ``least`` with any template."""
    required_words = _find_required_words(index, least)
    vocabulary = sorted({row.term for row in index})
    max_idf = max((row.rarity for row in index), default=0.0)

    def has_required_word(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(required_words))

    def may_match(words: Column) -> Column:
        bound = let(
            _with_bigrams(words),
            lambda terms: _cosine_upper_bound(terms, vocabulary, max_idf, unseen_idf),
        )
        return has_required_word(words) & (bound >= least)

    splits = (
        F.split(text, delimiter)
        for delimiter in (
            _HEADER_END_PATTERN,
            _PARAGRAPH_END_PATTERN,
            _SENTENCE_END_PATTERN,
        )
    )
    passages = F.array_distinct(F.concat(F.array(text), *splits))
    candidates = F.filter(passages, lambda passage: let(_tokenize(passage), may_match))
    return F.when(has_required_word(_tokenize(text)), candidates).otherwise(F.array())


def _find_required_words(index: Sequence[Row], least: float) -> list[str]:
    """Return words of which a passage must contain at least one to reach similarity ``least`` with any template.

    Cosine similarity is at most the norm of the template's unit vector restricted to the shared terms. Words
    and their bigrams are removed from each template until the remaining norm is below ``least``. Any order
    is correct; long, high-weight words are chosen first because they are the most selective.
    """
    vectors, required_words = defaultdict(dict), set()
    for row in index:
        vectors[row.template][row.term] = row.share
    for remaining in vectors.values():
        while remaining and math.hypot(*remaining.values()) >= least:
            _, word = max(
                (weight * len(term), term)
                for term, weight in remaining.items()
                if " " not in term
            )
            required_words.add(word)
            remaining = {
                term: weight
                for term, weight in remaining.items()
                if word not in term.split(" ")
            }
    return sorted(required_words)


def _cosine_upper_bound(
    terms: Column, vocabulary: list[str], max_idf: float, unseen_idf: float
) -> Column:
    """Return an upper bound on a passage's cosine similarity, from the in-vocabulary norm of its unit vector.

    The squared sublinear term frequency is concave, so in-vocabulary terms have the most weight when they
    are equally frequent. Out-of-vocabulary terms have the least weight when each occurs once.
    """

    def compute_bound(known_terms: Column) -> Column:
        def bound_from_count(n_distinct: Column) -> Column:
            known_sq_norm = n_distinct * F.pow(
                max_idf * (1 + F.log(F.size(known_terms) / n_distinct)), 2
            )
            unseen_sq_norm = (
                F.size(F.array_distinct(terms)) - n_distinct
            ) * unseen_idf**2
            return F.when(
                n_distinct > 0, F.sqrt(known_sq_norm / (known_sq_norm + unseen_sq_norm))
            ).otherwise(0.0)

        return let(F.size(F.array_distinct(known_terms)), bound_from_count)

    return let(F.filter(terms, lambda term: term.isin(vocabulary)), compute_bound)


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _with_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return ``term`` and its sublinear ``frequency`` for the unigrams and bigrams of each text."""
    terms = let(_tokenize(F.col("text")), _with_bigrams)
    grouped = texts.select(*keys, F.explode(terms).alias("term")).groupBy(*keys, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("frequency"))


def _find_best_matches(
    texts: DataFrame,
    idf_lookup: LookupTable,
    postings: LookupTable,
    unseen_idf: float,
    min_cosine: float,
) -> DataFrame:
    """Return the best ``licence`` and its ``cosine`` for each ``text_id`` with a match among its ``passages``."""
    # All later grouping keys include text_id, so this is the only shuffle as long as the templates can be broadcast.
    passages = repartition_by_keys(texts, "text_id").select(
        "text_id", F.posexplode("passages").alias("passage", "text")
    )
    with_markers = passages.withColumn(
        "own", evaluate_once(_extract_licence_markers(F.col("text")))
    )
    terms = idf_lookup.join(
        _compute_term_frequencies(with_markers, "text_id", "passage", "own"), "left"
    )
    weight = F.col("frequency") * F.coalesce("rarity", F.lit(unseen_idf))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("text_id", "passage")))
    vectors = terms.select(
        "text_id",
        "passage",
        "own",
        "term",
        weight.alias("weight"),
        norm.alias("length"),
    )

    markers_match = F.expr(
        "own.variants = edition.variants AND size(array_except(edition.marks, own.marks)) = 0"
    )
    licence = (
        F.when(markers_match, F.col("licence")).otherwise(UNRECOGNISED).alias("licence")
    )
    grouped = postings.join(vectors).groupBy(
        "text_id", "passage", "length", "template", licence
    )
    scored = grouped.agg(F.sum(F.col("weight") * F.col("share")).alias("evidence"))
    cosine = F.round(F.col("evidence") / F.col("length"), 9)
    dot_product = F.round("evidence", 9)
    match = F.struct(cosine.alias("cosine"), dot_product.alias("evidence"), "licence")
    by_passage = scored.filter(cosine >= min_cosine).groupBy("text_id", "passage")
    nearest = by_passage.agg(
        F.min_by(
            match, F.struct(F.col("licence") == UNRECOGNISED, -cosine, "licence")
        ).alias("match")
    )
    best_match = F.min_by(
        "match",
        F.struct(-F.col("match.evidence"), "match.licence", -F.col("match.cosine")),
    )
    return (
        nearest.groupBy("text_id")
        .agg(best_match.alias("match"))
        .select("text_id", "match.licence", "match.cosine")
    )


def _build_template_index(
    texts: DataFrame, templates: Sequence[tuple[str, str]]
) -> tuple[LookupTable, LookupTable]:
    """Build two lookups keyed by term: its IDF across templates, and its normalized TF-IDF weight per template."""
    rows = [
        {"template": template_id, "licence": licence, "text": text}
        for template_id, (licence, text) in enumerate(templates)
    ]
    schema = pa.schema(
        {"template": pa.int32(), "licence": pa.string(), "text": pa.string()}
    )
    templates_df = texts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    ).coalesce(1)
    idf = 1 + F.log(
        (1 + len(templates)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    with_markers = templates_df.withColumn(
        "edition", _extract_licence_markers(F.col("text"))
    )
    terms = _compute_term_frequencies(
        with_markers, "template", "licence", "edition"
    ).withColumn("rarity", idf)
    weight = F.col("frequency") * F.col("rarity")
    normalized_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    index = LookupTable.of_computed(
        terms.withColumn("share", normalized_weight).drop("frequency"), ["term"]
    )
    idf_lookup = LookupTable(
        index.table.select("term", "rarity").distinct(), index.keys, index.size_in_bytes
    )
    return idf_lookup, index


def _find_nearest_licence_files(files: DataFrame) -> LookupTable:
    """Map each directory to the licence declared by its own licence files or those of its nearest ancestor."""
    keys = ["tree", "directory"]
    by_directory = files.filter(F.col("path").rlike(_LICENCE_FILE_PATTERN)).groupBy(
        "tree", F.col("directory").alias("ancestor")
    )
    directory_licences = by_directory.agg(
        F.array_join(F.array_sort(F.collect_set("licence")), " AND ").alias(
            "inherited"
        ),
        F.min("cosine").alias("inherited_cosine"),
        F.min("path").alias("licence_file"),
    )
    # Directory paths end with a slash, except for the root, which is the empty string.
    depths = F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    ancestors = F.transform(
        depths, lambda depth: F.left("directory", _prefix_length(depth))
    )
    directory_ancestors = (
        files.select(*keys).distinct().withColumn("ancestor", F.explode(ancestors))
    )
    ancestor_licences = LookupTable.of_computed(
        directory_licences, ["tree", "ancestor"]
    ).join(directory_ancestors)
    nearest = F.max_by(
        F.struct("inherited", "inherited_cosine", "licence_file"), F.length("ancestor")
    )
    return LookupTable.of_computed(
        ancestor_licences.groupBy(*keys)
        .agg(nearest.alias("nearest"))
        .select(*keys, "nearest.*"),
        keys,
    )


def _prefix_length(depth: Column) -> Column:
    """Return the length of the ``directory`` prefix up to and including its ``depth``-th slash."""
    before_slash = F.call_function(
        "substring_index", F.col("directory"), F.lit("/"), depth
    )
    return F.length(before_slash) + F.least(depth, F.lit(1))
