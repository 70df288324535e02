"""Ordered per-key operations that avoid sorting all rows of a key in a single task.

A plain window puts all rows of a key in one task. These operators split each key's rows into
slices (ranges of the ordering column), compute results within each slice, and resolve slice
boundaries using a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.evaluation import all_not_null
from stopclock.functions.numbers import floor_to
from stopclock.session import small_tasks
from stopclock.workspace import materialize


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_width: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the most recent non-null ``value_col`` among the key's preceding rows.

    ``order_col`` must be an integer column that is unique within a key. ``df`` is read twice.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = df.withColumn("_slice", _slice_key(order_col, slice_width))

    def previous_non_null(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(window)

    last_non_null = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))
    )
    carryover_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(last_non_null.alias("_closing"))
        .select(
            *slice_keys, previous_non_null("_closing", keys, "_slice").alias("_carried")
        )
    )
    partial_df = sliced_df.withColumn(
        output_col, previous_non_null(value_col, slice_keys, order_col)
    )
    result_df = partial_df.join(carryover_df, slice_keys).withColumn(
        output_col, F.coalesce(output_col, "_carried")
    )
    return result_df.drop("_slice", "_carried")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_width: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the per-key running sum of a non-null ``value_col``, including the current row.

    ``order_col`` must be an integer column that is unique within a key. ``df`` is read twice.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = df.withColumn("_slice", _slice_key(order_col, slice_width))

    def running_sum(column: str, partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window)

    totals_df = sliced_df.groupBy(*slice_keys).agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        *slice_keys,
        (running_sum("_total", keys, "_slice") - F.col("_total")).alias("_carried"),
    )
    partial_df = sliced_df.withColumn(
        output_col, running_sum(value_col, slice_keys, order_col)
    )
    result_df = partial_df.join(offsets_df, slice_keys).withColumn(
        output_col, F.col(output_col) + F.col("_carried")
    )
    return result_df.drop("_slice", "_carried")


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_width: int,
    value_cols: Sequence[str],
    tie_breakers: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value_cols`` (gaps and islands).

    ``order_cols`` must start with an integer column. If they are not unique within a key, only the first row
    by ``tie_breakers`` is kept. Values are compared null-safely, and rows with a null key are dropped.
    Besides the keys and values, the result has ``run_no`` (1-based), ``row_count``, and a struct of
    ``order_cols`` for the run's ``first`` and ``last`` row and for the ``next`` row after it, if any.
    ``tasks`` sets the number of sort partitions and defaults to the session's shuffle partitions.
    """
    slice_keys = [*keys, "_slice"]

    def maybe_repartition(
        input_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        return input_df.repartition(tasks, *partition_by) if tasks else input_df

    sliced_df = df.filter(all_not_null(*keys)).withColumn(
        "_slice", _slice_key(order_cols[0], slice_width)
    )
    with small_tasks(df.sparkSession):
        slice_runs_df = materialize(
            _runs_within_slices(
                maybe_repartition(sliced_df, slice_keys),
                slice_keys,
                order_cols,
                value_cols,
                tie_breakers,
            )
        )

    # Only a slice's first and last run can cross a slice boundary. Interior runs just need renumbering.
    is_boundary = (F.col("_piece_no") == 1) | F.isnull("next")
    boundary_df = _number_boundary_runs(
        maybe_repartition(slice_runs_df.filter(is_boundary), keys), keys
    )
    merged_df = boundary_df.groupBy(*keys, "run_no", "_values").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max_by("next", "_slice").alias("next"),
    )
    offsets_df = boundary_df.filter("_piece_no > 2").selectExpr(
        *slice_keys, "run_no - _piece_no AS _runs_before"
    )
    interior_df = maybe_repartition(
        slice_runs_df.filter(~is_boundary), slice_keys
    ).join(offsets_df, slice_keys)
    runs_df = merged_df.union(
        interior_df.withColumn(
            "run_no", F.col("_runs_before") + F.col("_piece_no")
        ).select(*merged_df.columns)
    )
    return runs_df.select(
        *keys, "run_no", "_values.*", "row_count", "first", "last", "next"
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Add ``output_col``: a consecutive row number starting at ``first``, computed with a distributed sort."""
    id_cols = {
        "_part": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_cols).withColumns(id_cols))
    partition_stats_df = sorted_df.groupBy("_part").agg(
        F.count("*").alias("rows"), F.min(output_col).alias("least")
    )
    preceding_count = F.sum("rows").over(Window.orderBy("_part")) - F.col("rows")
    # Small enough to broadcast: one row per sort partition.
    offsets_df = F.broadcast(
        partition_stats_df.select(
            "_part", (preceding_count + first - F.col("least")).alias("_shift")
        )
    )
    return (
        sorted_df.join(offsets_df, "_part")
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_part", "_shift")
    )


def _slice_key(column: str, width: int) -> Column:
    # Must be non-nullable, or joining on it would add a null filter to one side and prevent shuffle reuse.
    return F.zeroifnull(floor_to(F.col(column).cast("long"), width))


def _runs_within_slices(
    df: DataFrame,
    slice_keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Return the runs within each slice, numbered by ``_piece_no``, using a single shuffle and sort."""
    sliced_df = df.select(
        *slice_keys,
        F.struct(*order_cols).alias("last"),
        F.struct(*value_cols).alias("_values"),
        *tie_breakers,
    )
    window = Window.partitionBy(*slice_keys).orderBy("last", *tie_breakers)
    if tie_breakers:
        sliced_df = sliced_df.withColumn("_before", F.lag("last").over(window)).filter(
            "last IS DISTINCT FROM _before"
        )
    run_ends_df = sliced_df.withColumns(
        {
            "_row_no": F.row_number().over(window),
            "_slice_first": F.first("last").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_next_values": F.lead("_values").over(window),
            "next": F.lead("last").over(window),
        }
    ).filter("_values IS DISTINCT FROM _next_values")
    # Only the last row of each run remains, so derive each run's start from the end of the previous run.
    return run_ends_df.withColumns(
        {
            "_piece_no": F.row_number().over(window),
            "row_count": (
                F.col("_row_no") - F.lag("_row_no", default=0).over(window)
            ).cast("long"),
            "first": F.coalesce(F.lag("next").over(window), "_slice_first"),
        }
    ).drop("_row_no", "_slice_first", "_next_values", "_before", *tie_breakers)


def _number_boundary_runs(boundary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign ``run_no`` to each slice's first and last run, and fill in ``next`` across slice boundaries."""
    window = Window.partitionBy(*keys).orderBy("_slice", "_piece_no")
    is_continuation = F.col("_values").eqNullSafe(F.lag("_values").over(window))
    new_run_count = (
        F.when(F.col("_piece_no") > 1, F.col("_piece_no") - 1)
        .when(is_continuation, 0)
        .otherwise(1)
    )
    linked_df = boundary_df.withColumns(
        {
            "_started": new_run_count,
            "next": F.coalesce("next", F.lead("first").over(window)),
        }
    )
    return linked_df.withColumn(
        "run_no",
        F.sum("_started").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
