"""Tests for the models' optimality conditions and their accuracy on held-out days."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from stopclock.marts.tallies import to_departure_measures
from stopclock.models import queries
from stopclock.models.clusters import assign_punctuality_clusters
from stopclock.models.forecasts import cancellation_forecasts, delay_forecasts
from tests.comparing import assert_same_rows, defined
from tests.made_up import departure, frame

FIRST_TEST_DAY = date(2025, 3, 20)
HOLDOUT_FILTER = f"planned_date >= DATE '{FIRST_TEST_DAY}'"
DEPARTURE_KEY_SQL = "origin_id, service_name, planned_at"
DELAY_THRESHOLDS = (2, 3, 5, 7, 10, 15)


def get_plausible_departures(data_dir: str):
    return defined("service_day_departures", data_dir).filter(
        "ran AND abs(delay) <= 120"
    )


def test_delay_effects_are_coordinate_wise_optimal(spark, data_dir):
    factor_exprs = {
        "stop": "origin_id::VARCHAR",
        "service": "service_name",
        "hour": "strftime(planned_at, '%H')",
        "date": "planned_date::VARCHAR",
    }
    departures_pdf = (
        get_plausible_departures(data_dir)
        .select(
            "delay, "
            + ", ".join(f'{sql} AS "{name}"' for name, sql in factor_exprs.items())
        )
        .df()
    )
    effects_pdf = (
        queries.delay_effects(spark, data_dir)
        .toPandas()
        .set_index(["factor", "factor_level"])
    )
    assert np.allclose(effects_pdf.overall_mean, departures_pdf.delay.mean())

    residuals = (
        departures_pdf.delay
        - departures_pdf.delay.mean()
        - sum(
            departures_pdf[name].map(effects_pdf.effect[name]) for name in factor_exprs
        )
    )
    for factor in factor_exprs:
        residuals_by_level = residuals.groupby(departures_pdf[factor])
        assert (
            residuals_by_level.count().to_dict()
            == effects_pdf.delay_count[factor].to_dict()
        )
        coordinate_step = (
            residuals_by_level.sum() - 10 * effects_pdf.effect[factor]
        ) / (residuals_by_level.count() + 10)
        assert coordinate_step.abs().max() <= 0.01


def test_delay_forecasts_outperform_training_mean_baseline(spark, sample_tables):
    departures = get_plausible_departures(sample_tables)
    forecasts_df = queries.predict_delay(spark, sample_tables)
    expected = departures.filter(HOLDOUT_FILTER).aggregate(
        f"{DEPARTURE_KEY_SQL}, count(*), avg(delay)"
    )
    assert_same_rows(forecasts_df.drop("predicted_delay"), expected.fetchall())

    training_mean = departures.filter(f"NOT {HOLDOUT_FILTER}").df().delay.mean()
    scored_pdf = (
        departures.filter(HOLDOUT_FILTER)
        .df()
        .merge(forecasts_df.toPandas(), on=DEPARTURE_KEY_SQL.split(", "))
    )
    assert (scored_pdf.delay - scored_pdf.predicted_delay).abs().mean() <= 0.85 * (
        scored_pdf.delay - training_mean
    ).abs().mean()


def test_cancellation_forecasts_meet_minimum_auc(spark, sample_tables):
    holdout = defined("service_day_departures", sample_tables).filter(
        f"is_cancelled IN ('True', 'False') AND {HOLDOUT_FILTER}"
    )
    forecasts_df = queries.predict_cancellation(spark, sample_tables)
    expected = holdout.aggregate(
        f"{DEPARTURE_KEY_SQL}, count(*), count(*) FILTER (NOT ran)"
    )
    assert_same_rows(forecasts_df.drop("cancel_risk"), expected.fetchall())

    scored_pdf = holdout.df().merge(
        forecasts_df.toPandas(), on=DEPARTURE_KEY_SQL.split(", ")
    )
    assert scored_pdf.cancel_risk.between(0, 1).all()
    cancelled_ranks = scored_pdf.cancel_risk.rank()[~scored_pdf.ran]
    assert (
        cancelled_ranks.mean() - (len(cancelled_ranks) + 1) / 2
    ) / scored_pdf.ran.sum() >= 0.6


@pytest.mark.parametrize("forecast", [delay_forecasts, cancellation_forecasts])
def test_forecasts_use_only_training_rows_and_cover_unseen_keys(spark, forecast):
    def predict_by_stop(rows):
        result = forecast(
            to_departure_measures(frame(spark, "departures", rows)), FIRST_TEST_DAY
        ).collect()
        return {row.origin_id: row[-1] for row in result}

    flags = ("True", "False", "False")
    training_rows = [
        departure("2025-03-19 23:59", delay, is_cancelled=flag)
        for delay in (2, 6)
        for flag in flags
    ]
    holdout_rows = [
        departure("2025-03-20 05:00"),
        departure("2025-03-22 09:00", origin_id=9, service_name="New 1a"),
    ]
    holdout_outliers = [
        departure("2025-03-20 05:00", 99, is_cancelled=flag) for flag in flags
    ]
    expected = predict_by_stop(training_rows + holdout_rows)
    assert expected[9] == pytest.approx(4 if forecast is delay_forecasts else 1 / 3)
    assert predict_by_stop(
        training_rows + holdout_rows + holdout_outliers
    ) == pytest.approx(expected)
    assert predict_by_stop(holdout_rows + holdout_outliers) == {1: 0.0, 9: 0.0}


def test_clusters_are_compact_converged_and_ordered_by_punctuality(
    spark, sample_tables
):
    stops = queries.cluster_stops_by_punctuality(spark, sample_tables)
    share_exprs = ", ".join(
        f"avg((delay <= {threshold})::INTEGER)" for threshold in DELAY_THRESHOLDS
    )
    known_delays = defined("service_day_departures", sample_tables).filter(
        "ran AND delay IS NOT NULL"
    )
    expected = known_delays.aggregate(
        f"origin_id, count(*) AS delays, {share_exprs}"
    ).filter("delays >= 20")
    assert_same_rows(stops.drop("cluster_no"), expected.fetchall())

    stops = stops.toPandas()
    features = stops[[f"share_lte{threshold}" for threshold in DELAY_THRESHOLDS]]
    centroids = features.groupby(stops.cluster_no).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.share_lte5.is_monotonic_decreasing
    )
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[np.arange(len(stops)), stops.cluster_no]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    assert (assigned_distances**2).sum() <= 0.3 * (
        (features - features.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize(
    ("delays", "clusters"),
    [
        ([0] * 3, [0] * 3),
        ([0] * 9 + [4, 30], [0] * 9 + [1, 2]),
        ([30] * 20 + [8, 4, 0], [3] * 20 + [2, 1, 0]),
    ],
)
def test_each_distinct_profile_gets_own_cluster_when_at_most_k_exist(
    spark, delays, clusters
):
    rows = [
        departure("2025-03-01 12:00", delay, origin_id=stop_id)
        for stop_id, delay in enumerate(delays)
    ] * 20
    rows += [
        departure("2025-03-01 12:00", 0, origin_id=stop_id)
        for stop_id in range(len(delays) + 1)
    ]
    stops_df = assign_punctuality_clusters(
        to_departure_measures(frame(spark, "departures", rows))
    )
    assert_same_rows(stops_df.select("origin_id", "cluster_no"), enumerate(clusters))
