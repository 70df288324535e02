"""Tests that compare the skew-safe operators with brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stopclock.operators.components import connected_components
from stopclock.operators.linear_systems import solve_linear_system
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from stopclock.operators.proximity import EARTH_RADIUS_METRES, with_proximity_group
from stopclock.operators.quantiles import exact_quantiles
from stopclock.operators.sequences import collapse_consecutive_runs, with_previous_value
from stopclock.operators.timetable import with_delay
from tests.brute_force import groups, find_connected_components, find_proximity_groups
from tests.comparing import assert_same_rows, settings
from tests.made_up import BAD_TIMES, departure, frame

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_METRES)


def table(spark, rows, *names):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=names))


def test_delay_is_in_wall_clock_minutes(spark):
    rows = [
        departure("2025-03-07 23:58", 5),
        departure("2025-03-30 00:50", 80),
        departure("1999-12-31 12:00", -3),
        *(
            departure("2025-03-07 12:00", actual_departure_time=bad_time)
            for bad_time in BAD_TIMES
        ),
    ]
    delays_df = with_delay(frame(spark, "departures", rows)).select("delay_minutes")
    assert_same_rows(delays_df, [(5,), (80,), (-3,), *[(None,)] * len(BAD_TIMES)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.range(3000, numPartitions=20).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 50), 7) AS key"
    )
    squares_df = spark.range(30).selectExpr("id AS key", "id * id AS square")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        assert_same_rows(
            LookupTable.of(squares_df, ["key"]).join(df, how),
            df.join(squares_df, "key", how),
        )


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(16_000, numPartitions=16).selectExpr("1L AS key")
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = LookupTable.of(spark.range(5).toDF("key"), ["key"]).matched(df)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 5_000


@pytest.fixture(scope="module")
def sequences() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (key, time, rng.choice([None, 1, 1, 1, 2]))
        for key in "ab"
        for time in range(-60, 240)
    ]
    rows = [row for row in rows if rng.random() < 0.7 and not 100 < row[1] < 140]
    return sorted(
        rows + [("constant", time, None) for time in range(50)] + [("single", 5, 1)]
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_consecutive_runs_are_independent_of_slice_width(spark, sequences, slice_width):
    expected = []
    for key, rows in groupby(sequences, lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(rows, lambda row: row[2])
        ]
        for run_no, (value, times) in enumerate(runs, start=1):
            next_run_start = runs[run_no][1][0] if run_no < len(runs) else None
            expected.append(
                (key, run_no, value, len(times), times[0], times[-1], next_run_start)
            )
    runs = collapse_consecutive_runs(
        table(spark, sequences, "key", "at", "value"),
        ["key"],
        ["at"],
        slice_width,
        ["value"],
    )
    assert_same_rows(
        runs.select(
            "key", "run_no", "value", "row_count", "first.at", "last.at", "next.at"
        ),
        expected,
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_previous_value_is_independent_of_slice_width(spark, sequences, slice_width):
    expected, last_value_by_key = [], {}
    for key, time, value in sequences:
        expected.append((key, time, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    df = table(spark, sequences, "key", "at", "value")
    assert_same_rows(
        with_previous_value(df, ["key"], "at", slice_width, "value", "previous"),
        expected,
    )


@pytest.mark.parametrize("bin_width", [0.001, 0.5, 1e9])
def test_quantiles_are_independent_of_bin_width(spark, bin_width):
    rng = random.Random(2)
    samples = {
        "one": [3.5],
        "two": [-1.0, 9.0],
        "ties": [2.0] * 90 + [7.0] * 5,
        "spread": [rng.gauss(0, 3) for _ in range(500)] + [1e6],
    }
    df = table(
        spark,
        [(key, value) for key in samples for value in [*samples[key], None]],
        "key",
        "value",
    )
    quantiles = {"least": 0.0, "low": 0.05, "high": 0.95, "most": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in samples.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", quantiles, bin_width), expected
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    edges = [(node, node + 1) for node in range(1500)] + [
        (5000, leaf) for leaf in range(5001, 5300)
    ]
    edges += [(-1, -2), (-2, -1), (-7, -7)]
    components_df = connected_components(table(spark, edges, "node", "neighbour"))
    assert groups(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def generate_random_points(rng, latitude, longitude, count, extent_metres):
    longitude_scale = 1 / math.cos(math.radians(latitude))
    return [
        (
            latitude + rng.uniform(0, extent_metres) * DEGREES_PER_METRE,
            longitude
            + rng.uniform(0, extent_metres) * DEGREES_PER_METRE * longitude_scale,
        )
        for _ in range(count)
    ]


def assert_proximity_groups(spark, points: list[tuple]) -> set[frozenset]:
    points_df = table(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id",
        "north",
        "east",
    )
    actual_groups = groups(
        with_proximity_group(points_df, "north", "east", 150, "group")
        .select("id", "group")
        .collect()
    )
    assert actual_groups == find_proximity_groups(dict(enumerate(points)))
    return actual_groups


def test_proximity_grouping_handles_poles_antimeridian_and_equator(spark):
    points = generate_random_points(random.Random(3), 51.1, -31.2, 250, 2500)
    points += [
        (10.0, 179.9996),
        (10.0, -179.9996),
        (89.9995, 0.0),
        (89.9995, 180.0),
        (-90.0, 5.0),
        (-90.0, 77.0),
    ]
    points += [
        (0.0, 0.0),
        (0.0, 0.0),
        (149.99 * DEGREES_PER_METRE, 0.0),
        (300 * DEGREES_PER_METRE, 0.0),
    ]
    assert_proximity_groups(spark, points)


def test_null_or_non_finite_coordinates_get_null_group(spark):
    points_df = table(
        spark,
        [(math.inf, 1.0), (1.0, math.nan), (None, 1.0), (1.0, 1.0)],
        "north",
        "east",
    )
    assert (
        with_proximity_group(points_df, "north", "east", 150, "area")
        .filter("area IS NULL")
        .count()
        == 3
    )


def test_dense_clusters_are_merged_by_single_pair_within_radius(spark):
    rng, points = random.Random(4), []
    for longitude, gap_metres in [(0.0, 149.9), (1.0, 150.1)]:
        points += generate_random_points(rng, 40, longitude, 100, 5) + [
            (40 + 6 * DEGREES_PER_METRE, longitude)
        ]
        points += generate_random_points(
            rng, 40 + (7 + gap_metres) * DEGREES_PER_METRE, longitude, 100, 5
        ) + [(40 + (6 + gap_metres) * DEGREES_PER_METRE, longitude)]
    assert sorted(map(len, assert_proximity_groups(spark, points))) == [101, 101, 202]


def test_conjugate_gradient_solves_small_linear_system(spark):
    matrix = np.array([[4.0, 1, 0], [1, 3, -1], [0, -1, 5]])
    target = np.array([1.0, 2, 3])
    entries_df = table(
        spark,
        [(*index, value) for index, value in np.ndenumerate(matrix)],
        "row",
        "key",
        "entry",
    )
    rows = [(key, target[key], matrix[key, key], 1e-11) for key in range(3)]

    def multiply(vector_df):
        return (
            entries_df.join(vector_df, "key")
            .groupBy("row")
            .agg(F.expr("sum(entry * value)"))
            .toDF("key", "product")
        )

    solution_df = solve_linear_system(
        table(spark, rows, "key", "target", "diagonal", "tolerance"), "key", multiply
    )
    assert_same_rows(
        solution_df.select("key", "solution"),
        enumerate(np.linalg.solve(matrix, target).tolist()),
    )
