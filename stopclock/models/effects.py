"""Decompose delay into additive stop, service, hour and date effects using ridge regression.

Stops far outnumber all other factor levels, but a stop's effect has a closed form given the
others. Eliminating the stops leaves a system over the *shared* levels (services, hours and dates)::

    (RIDGE_PENALTY * I + sum(weight * z * z')) * effects = sum(pull * z)

The sums run over *groups*, each with a loading vector ``z`` over the shared levels: one group per
combination of service, hour and date, and one with negative weight per stop. The history is
scanned once. The loadings then stay partitioned by group, so each solver iteration shuffles only
one partial sum per level and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.evaluation import explode_non_null
from stopclock.functions.moments import hour_of
from stopclock.functions.numbers import ratio
from stopclock.marts.tallies import filter_plausible_delays
from stopclock.operators.linear_systems import solve_linear_system
from stopclock.operators.lookup import LookupTable, size_in_bytes
from stopclock.workspace import cached, materialize, materialize_with_metrics

# Shrinks each effect towards 0, equivalent to adding this many departures with average delay.
RIDGE_PENALTY = 10

# The fit has converged when refitting any single effect would change it by at most this many minutes.
TOLERANCE_MINUTES = 0.008

_SHARED_FACTORS = ("service", "hour", "date")
_CELLS_PER_TASK = 2_000_000


def fit_additive_effects(tallies_df: DataFrame) -> DataFrame:
    """Estimate the effect of each factor level, in minutes above the ``overall_mean`` delay."""
    counts_df, metrics = materialize_with_metrics(
        _joint_counts(tallies_df),
        mean=ratio(F.sum("total"), F.sum("n")),
        cells=F.count("*"),
    )
    overall_mean = F.lit(metrics["mean"]).cast("double")
    n_tasks = max(
        tallies_df.sparkSession.sparkContext.defaultParallelism,
        metrics["cells"] // _CELLS_PER_TASK,
    )
    with cached(_compute_loadings(counts_df, overall_mean, n_tasks)) as loadings_df:
        equations_df = _build_normal_equations(loadings_df)
        equations_df, metrics = materialize_with_metrics(
            equations_df, size=size_in_bytes(equations_df)
        )

        def join_loadings(vector_df: DataFrame) -> DataFrame:
            return LookupTable(vector_df, ["level"], metrics["size"]).join(loadings_df)

        solution_df = solve_linear_system(
            equations_df, "level", lambda df: _matrix_vector_product(join_loadings(df))
        )
        stops_df = _compute_stop_effects(
            join_loadings(solution_df.selectExpr("level", "solution AS value"))
        )
        effects_df = materialize(
            solution_df.selectExpr(
                "level", "delay_count", "solution AS effect"
            ).unionByName(stops_df)
        )
    factor_and_level = F.split("level", ":", 2)
    return effects_df.select(
        factor_and_level[0].alias("factor"),
        factor_and_level[1].alias("factor_level"),
        "delay_count",
        overall_mean.alias("overall_mean"),
        "effect",
    )


def _joint_counts(tallies_df: DataFrame) -> DataFrame:
    """Aggregate delays by stop and shared level, and by combination of shared levels, in one pass."""
    factors_df = filter_plausible_delays(tallies_df).withColumns(
        {
            "stop": F.col("origin_id"),
            "service": F.col("service_name"),
            "hour": hour_of(F.col("quarter_hour")),
            "date": F.col("planned_date"),
        }
    )
    grouping_sets = [
        *(["stop", factor] for factor in _SHARED_FACTORS),
        list(_SHARED_FACTORS),
    ]
    return factors_df.groupingSets(grouping_sets, "stop", *_SHARED_FACTORS).agg(
        F.sum("delay_count").alias("n"), F.sum("delay_sum").alias("total")
    )


def _compute_loadings(
    counts_df: DataFrame, overall_mean: Column, n_tasks: int
) -> DataFrame:
    """Return one row per group and shared level. Even a hub stop has only one row per service, hour and date.

    A group's ``size`` is its delay count, and ``excess`` is the sum of its deviations from the overall mean.
    Each delay is counted once per shared factor, so the sums are divided by the number of factors.
    """
    level_keys = [_factor_level_key(factor) for factor in _SHARED_FACTORS]
    df = counts_df.select(
        F.coalesce(_factor_level_key("stop"), F.concat(*level_keys)).alias("group"),
        F.col("stop").isNotNull().alias("is_stop"),
        explode_non_null(*level_keys).alias("level"),
        "n",
        "total",
    )
    group_window = Window.partitionBy("group")
    size, total = (
        F.sum(column).over(group_window) / len(_SHARED_FACTORS)
        for column in ("n", "total")
    )
    df = df.repartition(n_tasks, "group").withColumns(
        {"size": size, "excess": total - overall_mean * size}
    )
    return df.selectExpr(
        "group",
        "is_stop",
        "level",
        "bigint(size) AS size",
        "if(is_stop, n, 1) AS load",
        f"if(is_stop, -1 / (size + {RIDGE_PENALTY}), size) AS weight",
        f"if(is_stop, -excess / (size + {RIDGE_PENALTY}), excess) AS pull",
    )


def _build_normal_equations(loadings_df: DataFrame) -> DataFrame:
    equations_df = loadings_df.groupBy("level").agg(
        F.expr("sum(load) FILTER (WHERE is_stop) AS delay_count"),
        F.expr("sum(pull * load) AS target"),
        F.expr(f"{RIDGE_PENALTY} + sum(weight * load * load) AS diagonal"),
    )
    return equations_df.withColumn(
        "tolerance", (F.col("delay_count") + RIDGE_PENALTY) * TOLERANCE_MINUTES
    )


def _matrix_vector_product(joined_df: DataFrame) -> DataFrame:
    projected_df = joined_df.withColumn(
        "projection", F.expr("sum(load * value) OVER (PARTITION BY group)")
    )
    return projected_df.groupBy("level").agg(
        F.expr(
            f"{RIDGE_PENALTY} * max(value) + sum(weight * load * projection) AS product"
        )
    )


def _compute_stop_effects(joined_df: DataFrame) -> DataFrame:
    """Return each stop's mean residual after the shared effects, shrunk by the ridge penalty."""
    grouped_stops = joined_df.filter("is_stop").groupBy("group", "size")
    return grouped_stops.agg(F.expr("sum(weight * load * value) - max(pull)")).toDF(
        "level", "delay_count", "effect"
    )


def _factor_level_key(factor: str) -> Column:
    level = F.col(factor).cast("string")
    return F.concat(
        F.lit(f"{factor}:"), F.lpad(level, 2, "0") if factor == "hour" else level
    )
