"""Unit tests for column expressions, using hand-written inputs."""

from __future__ import annotations

from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stopclock.functions.csv_text import field_value, split_raw_fields, read_integer
from stopclock.functions.json_text import read_json_exactly, read_json_loosely
from stopclock.functions.markers import (
    GREEN_TO_RED,
    ORANGE_TO_BLUE,
    marker_colour,
    tooltip_text,
)
from stopclock.functions.moments import (
    local_timestamp,
    parse_feed_date,
    read_local_time,
    format_time_bucket,
)
from stopclock.functions.numbers import (
    has_three_distinct,
    percent,
    ratio,
    round_half_even,
    share_as_percent,
)
from stopclock.functions.services import (
    extract_line,
    extract_service,
    sortable_line,
    sortable_service,
)
from tests.made_up import BAD_DATES


@pytest.fixture
def assert_maps(spark):
    def check(function, sql_type: str, expected: dict) -> None:
        input_df = spark.range(1).select(
            F.explode(F.lit(list(expected)).cast(f"array<{sql_type}>")).alias("value")
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect())
            == expected
        )

    return check


def test_dates_are_parsed_strictly(assert_maps):
    valid_cases = {
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date(1, 1, 1),
        "31/12/9999": date(9999, 12, 31),
    }
    invalid_cases = dict.fromkeys(
        [*BAD_DATES, "29/02/2025", "01/13/2025", "01/01/0000", "٠١/٠١/٢٠٢٥", None]
    )
    assert_maps(
        lambda _: parse_feed_date("value"), "string", valid_cases | invalid_cases
    )


def test_local_timestamp_handles_both_dst_transitions(assert_maps):
    expected = {
        1743296399: datetime(2025, 3, 30, 0, 59, 59),
        1743296400: datetime(2025, 3, 30, 2),
        1761440399: datetime(2025, 10, 26, 1, 59, 59),
        1761440400: datetime(2025, 10, 26, 1),
    }
    assert_maps(local_timestamp, "bigint", expected)


def test_ambiguous_local_time_resolves_to_earlier_instant(assert_maps):
    invalid_cases = dict.fromkeys(
        ["2025-10-26", "2025-02-30 01:00:00", " 2025-10-26 01:00:00", None]
    )
    assert_maps(
        read_local_time,
        "string",
        {"2025-10-26 01:00:00": 1761436800, "1970-01-01 01:00:01": 1} | invalid_cases,
    )


def test_times_are_floored_to_bucket_start(assert_maps):
    assert_maps(
        lambda minute: format_time_bucket(minute, 15),
        "int",
        {314: "05:00:00", 315: "05:15:00"},
    )
    assert_maps(
        lambda minute: format_time_bucket(minute, 30),
        "int",
        {329: "05:00:00", 1439: "23:30:00"},
    )


def test_extracts_service_line_and_sort_keys(assert_maps):
    def extract_parts(name):
        return F.array(
            extract_service(name),
            extract_line(name),
            sortable_service(name),
            sortable_line(name),
        )

    expected = {
        "Urban 2n": ["2n", "2", "02n", "02"],
        "Urban 104a ": ["104a", "104", "104a", "104"],
        "Rapid R2": ["R2", "R", "0R2", "0R"],
        "Airport Link A2": ["Link", "Lin", "Link", "Lin"],
        "Rural 7": ["7", None, "007", "00"],
        "Urban  2n": [None, None, "000", "00"],
        "Shuttle": [None] * 4,
    }
    assert_maps(extract_parts, "string", expected)


def test_ratio_rounding_matches_exact_fractions(spark):
    numerator = F.col("id")
    denominator = F.col("whole")
    pairs_df = spark.range(-3000, 3001).withColumn(
        "whole", F.explode(F.lit([7, 8, 200, 2000, 3000]))
    )
    share = ratio(F.pmod(numerator, denominator), denominator)
    rounded_cols = (
        round_half_even(ratio(numerator, denominator), 2),
        round_half_even(percent(numerator, denominator), 1),
        round_half_even(share_as_percent(share), 1),
    )
    for numerator, denominator, *actual in pairs_df.select(
        "*", *rounded_cols
    ).collect():
        exact = Fraction(numerator, denominator)
        assert actual == [
            float(round(exact, 2)),
            float(round(100 * exact, 1)),
            float(round(100 * (exact % 1), 1)),
        ]


def test_detects_at_least_three_distinct_values(spark):
    samples = [
        [5],
        [5, 5, 5],
        [5, 9, 5, 9],
        [5, 6, 7],
        [-3, 0, 0, 3],
        [1743500000 + offset for offset in (0, 0, 1, 2)],
    ]
    samples_df = (
        spark.range(1)
        .select(F.posexplode(F.lit(samples)))
        .select("pos", F.explode("col").alias("value"))
    )
    actual = dict(samples_df.groupBy("pos").agg(has_three_distinct("value")).collect())
    assert actual == {
        index: len(set(sample)) >= 3 for index, sample in enumerate(samples)
    }


def test_json_parsers_reject_envelope_injection(assert_maps):
    # Suffixes crafted to imitate the JSON envelope that wraps the input.
    suffixes = [
        '],"x":[1',
        '],"complete":true}junk',
        '],"x":[',
        ']},"members":{"a":[{"n":2}',
        "]}}",
        ',{"n":2}',
    ]
    expected = {'{"n":1}': 1} | {'{"n":1}' + suffix: None for suffix in suffixes}
    for parse in (read_json_exactly, read_json_loosely):
        assert_maps(
            lambda text, parse=parse: parse(text, "struct<n: int>")["n"],
            "string",
            expected,
        )


def test_splits_and_unquotes_csv_fields(assert_maps):
    expected = {
        "a,,b": ["a", None, "b"],
        ' a ,"",': [" a ", None, None],
        '"x, ""y""",z': ['x, "y"', "z"],
        'Old "Kiln" Wharf,\\': ['Old "Kiln" Wharf', "\\"],
        'a,"cut off': None,
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
    }
    assert_maps(
        lambda line: F.transform(split_raw_fields(line), field_value),
        "string",
        expected,
    )


def test_read_integer_accepts_only_plain_64_bit_integers(assert_maps):
    invalid_cases = dict.fromkeys([str(2**63), " 1", "1\n", "1.0", "1e3", "-", ""])
    assert_maps(
        read_integer, "string", {"007": 7, str(-(2**63)): -(2**63)} | invalid_cases
    )


def test_marker_colours_are_clamped_to_their_scale(assert_maps):
    def get_colours(delay):
        return F.array(
            marker_colour(delay, ORANGE_TO_BLUE), marker_colour(delay, GREEN_TO_RED)
        )

    expected = {
        -3.0: ["#ffa500ff", "#008000ff"],
        3.75: ["#7f527fff", "#7f4000ff"],
        99.0: ["#0000ffff", "#ff0000ff"],
        None: [None, None],
    }
    assert_maps(get_colours, "double", expected)


def test_tooltips_show_one_decimal_and_no_negative_zero(assert_maps):
    def get_delay_text(delay):
        return F.substring_index(
            tooltip_text(F.lit("100%s"), F.lit("2n"), F.lit(1234), delay), "</b> ", -1
        )

    expected = {
        -0.04: "0.0 minutes",
        0.25: "0.2 minutes",
        1e7: "10000000.0 minutes",
        None: None,
    }
    assert_maps(get_delay_text, "double", expected)
