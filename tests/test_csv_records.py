"""Test multiline CSV parsing against a sequential reference parser. All malformed input is synthetic."""

from __future__ import annotations

import bz2
import random
import re

from stopclock.operators.sequences import with_running_sum
from stopclock.sources import quote_scan
from stopclock.sources.csv_files import read_csv_files
from tests.comparing import assert_same_rows, settings

COLUMN_HEADERS = {"n": ["n"], "text": ["text"]}
FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,"\n]*)'


def parse_records_sequentially(lines: list[str]) -> list[tuple[int, str]]:
    """Return (line number, text) per record, using a single line where no two-field multiline record matches."""
    records, start = [], 0
    while start < len(lines):
        candidate_ends = range(start + 2, len(lines) + 1)
        end = next(
            (
                i
                for i in candidate_ends
                if re.fullmatch(
                    f"{FIELD_PATTERN},{FIELD_PATTERN}", "\n".join(lines[start:i])
                )
            ),
            start + 1,
        )
        records.append((start + 2, "\n".join(lines[start:end])))
        start = end
    return [(line_no, text) for line_no, text in records if text]


def test_mixed_valid_and_malformed_records_match_sequential_parser(
    spark, tmp_path, monkeypatch
):
    rng, expected = random.Random(11), []
    sample_lines = [
        "1,a",
        '1,"a"',
        '1,"a',
        '1,"',
        '"',
        'b"',
        '",b',
        '","',
        'a""b',
        "",
        "x,y,z",
        'a"b',
        '"a',
        '""',
        '"""',
    ]
    for file_no in range(60):
        lines = rng.choices(sample_lines, k=40)
        (tmp_path / f"{file_no}.csv").write_text("\n".join(["n,text", *lines, ""]))
        expected += [
            (f"{file_no}.csv", *record) for record in parse_records_sequentially(lines)
        ]
    assert sum("\n" in text for *_, text in expected) > 100

    monkeypatch.setattr(quote_scan, "SCAN_WIDTH", 3)
    records = read_csv_files(spark, str(tmp_path), COLUMN_HEADERS)
    assert_same_rows(
        records.selectExpr(
            "substring_index(file_path, '/', -1)", "line_no", "raw_line"
        ),
        expected,
    )


def test_record_can_span_many_lines_and_input_splits(spark, tmp_path):
    rng = random.Random(4)
    long_field = "\n".join(f'{rng.random()}, said "{line}"' for line in range(70_000))
    text = 'n,text\n0,"cut\n1,a\n2,"' + long_field.replace('"', '""') + '"\n3,"\n"\n'
    (tmp_path / "a.csv.bz2").write_bytes(bz2.compress(text.encode(), compresslevel=1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        records = read_csv_files(spark, str(tmp_path), COLUMN_HEADERS).select(
            "line_no", "problem", "n", "text"
        )
    valid_rows = [
        (3, None, "1", "a"),
        (4, None, "2", long_field),
        (70_004, None, "3", "\n"),
    ]
    assert_same_rows(records, [(2, "bad_fields", None, None), *valid_rows])


def test_running_sum_carries_across_buckets_and_gaps(spark):
    df = (
        spark.range(-20, 60)
        .filter("id NOT BETWEEN 5 AND 30")
        .selectExpr("pmod(id, 2) AS key", "id")
    )
    sums = with_running_sum(df, ["key"], "id", 7, "id", "total").select(
        "key", "id", "total"
    )
    assert_same_rows(
        sums, df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY id)")
    )
