"""Single-linkage clustering of geographic points with a distance threshold.

Points are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the
date line, and assigned to cubic grid cells small enough that any two points in a cell are within
the threshold. It remains to find which nearby cells contain at least one close pair of points. A
small sample from each cell is nearly always enough. Dense cells that remain unresolved are
subdivided repeatedly until their subcells are out of range or small enough to resolve. The result
is exact, and no step does an all-pairs comparison of the points in a dense area.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.operators.components import connected_components
from stopclock.operators.layout import union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import top_n_per_key
from stopclock.workspace import materialize, materialize_with_metrics

EARTH_RADIUS_METRES = 6_371_000
MAX_POINTS_PER_CELL = 16

_AXES = ("x", "y", "z")
# A cell's diagonal is just under the search radius, so close points are at most two cells apart.
_CELLS_PER_RADIUS = 1.75
_CELLS_PER_BLOCK_SIDE = 4
# Double precision cannot resolve positions on the globe much below this many metres.
_MIN_CELL_SIZE = 1e-9


def with_proximity_group(
    df: DataFrame, latitude: str, longitude: str, metres: float, output_column: str
) -> DataFrame:
    """Add ``output_column``, a group ID shared by points connected through hops of at most ``metres``.

    Coordinates are in degrees, and the group ID is null unless both are finite. Distances are
    great-circle distances. ``df`` is read twice.
    """
    radius = 2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))
    cell_size = radius / _CELLS_PER_RADIUS
    indexed_df = df.withColumn("_point", _position(F.col(latitude), F.col(longitude)))
    indexed_df = indexed_df.withColumn(
        "node",
        F.when(
            F.abs("_point.x") < math.inf,
            _cell_key(_cell_index(F.col("_point"), cell_size)),
        ),
    )
    points_df = (
        indexed_df.filter("node IS NOT NULL")
        .select("node", F.col("_point").alias("point"))
        .distinct()
    )
    component_lookup = LookupTable.of_computed(
        connected_components(_find_connected_cells(points_df, cell_size, radius)),
        ["node"],
    )
    grouped_df = component_lookup.join(indexed_df, "left").withColumn(
        output_column, F.coalesce("component", "node")
    )
    return grouped_df.drop("_point", "node", "component")


def _find_connected_cells(
    points_df: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return the cell pairs ``(node, neighbour)`` that contain two points within ``radius`` of each other."""
    pairs_df = _candidate_cell_pairs(_group_into_cells(points_df, cell_size))
    edge_dfs = []
    while True:
        in_range_df = pairs_df.filter(
            _min_cell_distance(F.col("one.cube"), F.col("other.cube")) * cell_size
            <= radius
        )
        classified_df, metrics = materialize_with_metrics(
            _classify_pairs(in_range_df, radius), open=F.count_if(~F.col("close"))
        )
        edge_dfs.append(classified_df.filter("close").select("node", "neighbour"))
        if not metrics["open"] or cell_size < _MIN_CELL_SIZE:
            return union_by_name(edge_dfs)
        cell_size /= 2
        unresolved_df = classified_df.join(
            edge_dfs[-1], ["node", "neighbour"], "left_anti"
        )
        unresolved_cells = LookupTable.of_keys(
            unresolved_df.select(F.explode(F.array("node", "neighbour")).alias("node")),
            ["node"],
        )
        pairs_df = _subdivide_pairs(
            unresolved_df,
            _group_into_cells(unresolved_cells.matched(points_df), cell_size),
        )


def _group_into_cells(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell with its first points. One point over ``MAX_POINTS_PER_CELL`` marks a dense cell."""
    indexed_df = points_df.withColumn("cube", _cell_index(F.col("point"), cell_size))
    sampled_df = top_n_per_key(
        indexed_df, ["node", "cube"], ["point"], MAX_POINTS_PER_CELL + 1, "_position"
    )
    return materialize(
        sampled_df.groupBy("node", "cube").agg(F.collect_list("point").alias("points"))
    )


def _candidate_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Pair each cell with the cells in the eight surrounding blocks; a block holds up to 64 cells."""
    cell = F.col("cube")
    nearby_blocks = [
        _parent_cell(cell, _CELLS_PER_BLOCK_SIDE, offsets)
        for offsets in product((-2, 2), repeat=3)
    ]
    left_df = cells_df.select(
        F.explode(F.array(*nearby_blocks)).alias("block"), F.struct("*").alias("one")
    )
    right_df = cells_df.select(
        _parent_cell(cell, _CELLS_PER_BLOCK_SIDE).alias("block"),
        F.struct("*").alias("other"),
    )
    return left_df.join(right_df, "block").filter(
        F.col("one.node") < F.col("other.node")
    )


def _subdivide_pairs(unresolved_df: DataFrame, subcells_df: DataFrame) -> DataFrame:
    """Expand unresolved cell pairs into pairs of their subcells; a cell has at most eight subcells."""
    children_df = subcells_df.select(_parent_cell(F.col("cube"), 2), F.struct("*"))
    return unresolved_df.join(children_df.toDF("one_cube", "one"), "one_cube").join(
        children_df.toDF("other_cube", "other"), "other_cube"
    )


def _classify_pairs(pairs_df: DataFrame, radius: float) -> DataFrame:
    """Return the pairs that are ``close``, plus those that could be close through an unsampled point."""

    def is_near_other_cell(point: Column) -> Column:
        return F.exists(
            "other.points",
            lambda other: _euclidean_norm(*(point[a] - other[a] for a in _AXES))
            <= radius,
        )

    is_dense = (
        F.greatest(F.size("one.points"), F.size("other.points")) > MAX_POINTS_PER_CELL
    )
    classified_df = pairs_df.withColumn(
        "close", F.exists("one.points", is_near_other_cell)
    )
    return classified_df.filter(F.col("close") | is_dense).selectExpr(
        "one.node AS node",
        "other.node AS neighbour",
        "one.cube AS one_cube",
        "other.cube AS other_cube",
        "close",
    )


def _position(latitude: Column, longitude: Column) -> Column:
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return _vector(*(component * EARTH_RADIUS_METRES for component in unit_vector))


def _cell_index(point: Column, cell_size: float) -> Column:
    return _vector(*(F.floor(point[axis] / cell_size) for axis in _AXES))


def _cell_key(cell: Column) -> Column:
    return F.concat_ws("/", *(cell[axis].cast("string") for axis in _AXES))


def _parent_cell(
    cell: Column, factor: int, offsets: tuple[int, ...] = (0, 0, 0)
) -> Column:
    return _vector(
        *(
            F.floor((cell[axis] + offset) / factor)
            for axis, offset in zip(_AXES, offsets)
        )
    )


def _min_cell_distance(left: Column, right: Column) -> Column:
    """Return the minimum distance between two cells, in units of the cell size."""
    return _euclidean_norm(
        *(
            F.greatest(F.abs(left[axis] - right[axis]) - 1.0, F.lit(0.0))
            for axis in _AXES
        )
    )


def _vector(*components: Column) -> Column:
    return F.struct(
        *(component.alias(axis) for component, axis in zip(components, _AXES))
    )


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)
