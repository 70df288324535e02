"""Tests for licence scanning on small source trees. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stopclock.llm import licences
from stopclock.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    LICENCE_TEXTS,
    default_templates,
)
from stopclock.llm.licences import UNRECOGNISED, scan_licences
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, table

MIT = f"Copyright (c) 2020 Tansy Vale\n\n{LICENCE_TEXTS['MIT'][0]}\n\nThe software is provided as is."
GPL_HEADER = """/* Copyright 1999 Cinder Gate
 *
 * Kiln is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
 * License as published by the Free Software Foundation; either version 2 of the License, or (at your
 * option) any later version.
 */
int main() {}"""


def run_licence_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = table(
        spark, rows, doc_id="int64", repository="string", path="string", text="string"
    )
    return scan_licences(
        files_df.withColumns(dict.fromkeys(["licence", "directory", "tree"], F.lit(1))),
        **options,
    )


def test_detects_notices_anywhere_in_file(spark):
    bsd_header = textwrap.indent(
        f"Copyright 2001 Old Kiln. All rights reserved.\n\n{LICENCE_TEXTS['BSD-3-Clause'][0]}",
        "# ",
    )
    expected = [
        *default_templates(),
        ("MIT", MIT),
        ("GPL-2.0", GPL_HEADER),
        ("BSD-3-Clause", f"{bsd_header}\n\nimport os"),
        (
            "CC-BY-NC-4.0",
            f"{generate_text(1, 30_000)}\nLicenced under CC BY-NC 4.0.\n{generate_text(2, 50)}",
        ),
        (ALL_RIGHTS_RESERVED, "Copyright 2024 Tansy Vale. ALL RIGHTS RESERVED"),
        (None, "The pilot's license was under the seat."),
        (None, ""),
        (None, None),
    ]
    result_df = run_licence_scan(spark, [("r", "file", text) for _, text in expected])
    assert_same_rows(
        result_df.select("doc_id", "licence"),
        enumerate(licence for licence, _ in expected),
    )


def test_file_inherits_licence_from_nearest_ancestor_directory(spark):
    apache_notice = "Licensed under the Apache License, Version 2.0."
    files = [
        ("r", "LICENSE", MIT, "MIT", "LICENSE"),
        *[("r", "main.c", None, "MIT", "LICENSE")] * 2,
        ("r", "lib/COPYING.txt", apache_notice, "Apache-2.0", "lib/COPYING.txt"),
        ("r", "./lib//a/b/c/deep.c", "", "Apache-2.0", "lib/COPYING.txt"),
        ("r", "lib/own.c", GPL_HEADER, "GPL-2.0", "lib/own.c"),
        ("r", "library/license.py", "", "MIT", "LICENSE"),
        ("r", "odd/LICENCE.md", "Ask us first.", UNRECOGNISED, "odd/LICENCE.md"),
        ("r", "odd/x.c", "", UNRECOGNISED, "odd/LICENCE.md"),
        ("r", None, "", None, None),
        ("other", "lib/x.c", "", None, None),
        (None, "LICENSE-MIT", MIT, "MIT", "LICENSE-MIT"),
        (None, "LICENSE-APACHE", apache_notice, "Apache-2.0", "LICENSE-APACHE"),
        (None, "/src/x.c", "", "Apache-2.0 AND MIT", "LICENSE-APACHE"),
    ]
    result = (
        run_licence_scan(spark, [file[:3] for file in files])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licence, row.declared_in) for row in result] == [
        file[3:] for file in files
    ]
    assert [row.origin for row in result[:2]] + [result[10].origin] == [
        "own",
        "inherited",
        "none",
    ]


def test_score_is_tf_idf_cosine_similarity_and_ties_break_by_licence_name(spark):
    templates = [
        ("b", "license to use and to copy"),
        ("a", "license to use and to copy"),
        ("c", "no license at all"),
    ]
    text = "a license to use and to copy and use"

    def count_terms(passage: str) -> Counter:
        words = re.findall(r"\w+", passage)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(passage: str) -> dict:
        doc_freqs = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        return {
            term: (1 + math.log(tf)) * (1 + math.log(4 / (1 + doc_freqs[term])))
            for term, tf in count_terms(passage).items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    dot_product = sum(
        text_vector[term] * template_vector.get(term, 0) for term in text_vector
    )
    cosine = (
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*template_vector.values())
    )
    result_df = run_licence_scan(
        spark, [("r", "x", text)], templates=templates, min_cosine=0.5
    )
    assert_same_rows(result_df.select("licence", "cosine"), [("a", cosine)])


def test_detects_notices_without_licence_keyword(spark):
    notices = [
        ("LICENSE", MIT, "MIT"),
        (
            "a.txt",
            f"{generate_text(1, 200)}\nCC BY-NC 4.0\n{generate_text(2, 200)}",
            "CC-BY-NC-4.0",
        ),
        ("b.txt", "CC BY-SA 4.0", "CC-BY-SA-4.0"),
        (
            "c.txt",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        ("d.txt", "Distributed under the BSD 3-Clause.", "BSD-3-Clause"),
        ("data/LICENSE", "Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"),
    ]
    result_df = run_licence_scan(
        spark, [("r", path, text) for path, text, _ in notices]
    )
    assert_same_rows(
        result_df.select("path", "licence", "origin"),
        [(path, licence, "own") for path, _, licence in notices],
    )


@pytest.mark.parametrize("min_cosine", [0.3, 0.7, 1.0])
def test_passage_pruning_does_not_drop_matches(spark, monkeypatch, min_cosine):
    rng, files = random.Random(1), []
    for seed, (_, template) in enumerate(default_templates()):
        # Synthetic template variants: words dropped at random, text repeated, and random padding appended.
        subsampled = " ".join(word for word in template.split() if rng.random() < 0.7)
        texts = (
            template,
            subsampled,
            f"{subsampled} " * 9 + generate_text(seed, 5),
            f"{template[:-1]} {generate_text(seed, seed % 7)}",
        )
        files += [("r", "file", text) for text in texts]
    result_with_pruning = run_licence_scan(
        spark, files, min_cosine=min_cosine
    ).collect()
    monkeypatch.setattr(licences, "_BOUND_MARGIN", 2)
    assert_same_rows(
        result_with_pruning,
        run_licence_scan(spark, files, min_cosine=min_cosine).collect(),
    )
    assert sum(row.origin == "own" for row in result_with_pruning) >= len(
        default_templates()
    )


def test_similar_licences_are_not_confused_and_notices_override_inheritance(spark):
    files = [
        ("LICENSE", MIT, "MIT"),
        ("src/license_check.py", "import os", "MIT"),
        ("src/main.py", "", "MIT"),
        ("doc/LICENSE-2.0.txt", LICENCE_TEXTS["Apache-2.0"][0], "Apache-2.0"),
        ("doc/guide.md", "", "Apache-2.0"),
        ("first.c", GPL_HEADER.replace("version 2", "version 1"), UNRECOGNISED),
        (
            "library.c",
            GPL_HEADER.replace("GNU General", "GNU Library\n * General"),
            UNRECOGNISED,
        ),
        (
            "old.c",
            LICENCE_TEXTS["Apache-2.0"][1]
            .replace("Apache", "Mozilla Public")
            .replace("2.0", "1.1"),
            UNRECOGNISED,
        ),
        (
            "either.rs",
            "// SPDX-License-Identifier: MIT OR Apache-2.0\n",
            "MIT OR Apache-2.0",
        ),
        (
            "call.h",
            "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */",
            "GPL-2.0 WITH Linux-syscall-note",
        ),
        ("server.js", "SPDX-License-Identifier: SSPL-1.0.", "SSPL-1.0"),
        ("photo.txt", "Licensed under CC BY-NC 3.0.", UNRECOGNISED),
        (
            "pointer.go",
            "// All rights reserved.\n// The terms can be found in the\n// LICENSE file.",
            "MIT",
        ),
        ("closed.go", "// All rights reserved.", ALL_RIGHTS_RESERVED),
    ]
    result_df = run_licence_scan(spark, [("r", path, text) for path, text, _ in files])
    assert_same_rows(
        result_df.select("path", "licence"),
        [(path, licence) for path, _, licence in files],
    )


def test_inheritance_matches_brute_force_on_random_trees_with_duplicate_rows_and_null_ids(
    spark,
):
    rng = random.Random(6)
    licence_by_text = {MIT: "MIT", GPL_HEADER: "GPL-2.0", "": None, None: None}
    directories = (
        rng.choices(["a/", "b/", "ab/"], k=rng.randrange(5)) for _ in range(300)
    )
    filenames = ["LICENSE", "COPYING.md", "license_a.c", *["x.c"] * 9]
    paths = ["".join(directory) + rng.choice(filenames) for directory in directories]
    files = [
        (rng.choice(["r", "s", None]), path, rng.choice([*licence_by_text]))
        for path in paths
    ]
    licences_by_dir = {}
    for repository, path, text in files:
        if path.endswith(tuple(filenames[:2])):
            licences_by_dir.setdefault((repository, *path.split("/")[:-1]), set()).add(
                licence_by_text[text] or UNRECOGNISED
            )

    def resolve_licence(
        repository: str | None, path: str, text: str | None
    ) -> str | None:
        if licence_by_text[text] or path.endswith(tuple(filenames[:2])):
            return licence_by_text[text] or UNRECOGNISED
        ancestors = (
            (repository, *path.split("/")[:depth])
            for depth in reversed(range(path.count("/") + 1))
        )
        return next(
            (
                " AND ".join(sorted(licences_by_dir[directory]))
                for directory in ancestors
                if directory in licences_by_dir
            ),
            None,
        )

    rows = [(None, *file) for file in files * 2]
    result_df = scan_licences(
        table(
            spark,
            rows,
            doc_id="int64",
            repository="string",
            path="string",
            text="string",
        )
    )
    assert_same_rows(
        result_df.select("repository", "path", "licence"),
        [(*row[1:3], resolve_licence(*row[1:])) for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_licence_scan(spark, []).isEmpty()
