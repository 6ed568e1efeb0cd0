"""Tests for model quality on held-out months and for leakage of future data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from monthfold import plans
from monthfold.models.device_health import compact_health
from monthfold.models.faults import predict_faults
from monthfold.models.forecast import forecast_month
from monthfold.models.segments import segment_by_weekday
from monthfold.models.unusual import with_rank
from monthfold.presets import TRIP_COUNTS
from monthfold.sources.files import read_source
from tests.compare import connect
from tests.rows import compact_counts, create_df, write_source

JANUARY, FEBRUARY, MARCH, APRIL = (date(2020, month, 1) for month in (1, 2, 3, 4))


def daily_trips(data_dir) -> Counter:
    with connect(data_dir) as connection:
        vendor_days = connection.sql(
            "SELECT vendor_id, pickup_datetime::DATE FROM trips"
        ).fetchall()
    return Counter(key for key in vendor_days if None not in key)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    rows = plans.forecast_daily_trips(spark, str(data_root / "sf0.01")).collect()
    forecast_error, baseline_error = (
        sum(abs(row[column] - row.actual_trips) for row in rows) for column in (2, 4)
    )
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_covers_active_vendors_and_reports_actual_counts(spark, odd_dir):
    trip_counts = daily_trips(odd_dir)
    active_ids = {
        vendor_id for vendor_id, day in trip_counts if day.replace(day=1) == FEBRUARY
    }
    rows = plans.forecast_daily_trips(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (v, MARCH + timedelta(days=n)) for v in active_ids for n in range(31)
    )
    for vendor_id, day, forecast, actual, baseline in rows:
        (baseline_day,) = (
            d
            for n in range(23, 30)
            if (d := date(2020, 2, n)).weekday() == day.weekday()
        )
        assert (actual, baseline) == (
            trip_counts[vendor_id, day],
            trip_counts[vendor_id, baseline_day],
        )
        assert 0 <= forecast < math.inf


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    def make_seasonal_counts(month: date) -> list[int]:
        return [
            300 if (month + timedelta(days=n)).weekday() >= 5 else 100
            for n in range(31)
        ]

    def forecast_march(counts: dict) -> list[float]:
        return [
            row[2]
            for row in sorted(
                forecast_month(
                    compact_counts(spark, counts), TRIP_COUNTS, MARCH
                ).collect()
            )
        ]

    history = {(1, month): make_seasonal_counts(month) for month in (JANUARY, FEBRUARY)}
    predictions = forecast_march(history)
    assert predictions == pytest.approx(make_seasonal_counts(MARCH), rel=0.05)
    assert (
        forecast_march(
            history | {(1, MARCH): [9000] * 31, (2, MARCH): [1], (1, APRIL): [5]}
        )
        == predictions
    )


def test_segments_have_low_variance_and_consistent_centroids(spark, data_root):
    weekday_counts = {}
    for (vendor_id, day), count in daily_trips(data_root / "sf0.01").items():
        weekday_counts.setdefault(vendor_id, np.zeros(7))[day.weekday()] += count
    rows = plans.cluster_vendor_weeks(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.vendor_id for row in rows) == sorted(
        v for v, counts in weekday_counts.items() if counts.sum() >= 50
    )

    shares, segments, centroids = (
        np.array([row[column] for row in rows]) for column in (1, 2, 3)
    )
    assert np.allclose(
        shares,
        [
            weekday_counts[row.vendor_id] / weekday_counts[row.vendor_id].sum()
            for row in rows
        ],
    )
    assert set(segments) == {0, 1, 2, 3}
    for segment in range(4):
        assert np.allclose(
            centroids[segments == segment],
            shares[segments == segment].mean(axis=0),
            atol=0.01,
        )
    distances = np.linalg.norm(shares[:, None] - centroids[None], axis=2)
    assert (distances.diagonal() <= distances.min(axis=1) + 0.01).all()
    assert (distances.diagonal() ** 2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("vendors", [0, 2])
def test_segmentation_handles_fewer_profiles_than_clusters(spark, vendors):
    counts = {(vendor_id, JANUARY): [60] for vendor_id in range(vendors)} | {
        (9, JANUARY): [49]
    }
    rows = segment_by_weekday(compact_counts(spark, counts), TRIP_COUNTS).collect()
    assert [row.segment_centre for row in rows] == [[0, 0, 1, 0, 0, 0, 0]] * vendors


def test_fault_model_meets_auc_threshold_without_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = plans.predict_device_faults(spark, data_dir).collect()
    with connect(data_dir) as connection:
        expected_labels = connection.sql("""
            SELECT DISTINCT r.device_id, (f.device_id IS NOT NULL)::INT
            FROM device_readings r
            LEFT JOIN device_faults f ON f.device_id = r.device_id AND date_trunc('month', failed_on) = '2020-04-01'
            WHERE r.device_id IS NOT NULL AND date_trunc('month', read_at) = '2020-03-01'
            """).fetchall()
    assert sorted((row.device_id, row.failed) for row in rows) == sorted(
        expected_labels
    )
    positives, negatives = (
        np.array([row.fault_risk for row in rows if row.failed == label])
        for label in (1, 0)
    )
    assert (np.sign(positives[:, None] - negatives[None]).mean() + 1) / 2 >= 0.8

    readings_df = read_source(spark, data_dir, "device_readings").filter(
        "read_at < '2020-04-01'"
    )
    faults_df = read_source(spark, data_dir, "device_faults").filter(
        "failed_on < '2020-04-01'"
    )
    history_only_rows = predict_faults(
        compact_health(readings_df), faults_df, APRIL
    ).collect()
    assert dict(row[:2] for row in history_only_rows) == pytest.approx(
        dict(row[:2] for row in rows), abs=1e-7
    )


def test_fault_risk_is_valid_for_edge_case_readings(spark, odd_dir):
    rows = plans.predict_device_faults(spark, odd_dir).collect()
    assert rows and all(0 <= row.fault_risk <= 1 for row in rows)


def test_fault_risk_is_zero_without_prior_faults(spark):
    readings = [
        (month, 1, datetime(2020, month, 9), None, None, None, datetime(2020, 5, 1))
        for month in (2, 3)
    ]
    health_df = compact_health(create_df(spark, "device_readings", readings))
    faults_df = create_df(
        spark,
        "device_faults",
        [(1, 1, date(2020, 4, 30)), (2, None, MARCH), (3, 1, None)],
    )
    assert predict_faults(health_df, faults_df, APRIL).collect() == [(1, 0.0, 1)]


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng, readings = random.Random(8), []
    for device_id in range(150):
        for day in range(1, 32):
            energy = rng.uniform(15, 25)
            temperature = rng.gauss(24, 2)
            battery = rng.randint(75, 90)
            temperature += day if device_id == 1 else 0
            battery = rng.choice([60, 100]) if device_id == 2 else battery
            values = (
                (None, float("nan"), None)
                if device_id == 4
                else (energy, temperature, battery)
            )
            for _ in range(0 if device_id == 3 and day > 12 else rng.randint(1, 2)):
                readings.append(
                    (
                        len(readings),
                        device_id,
                        datetime(2020, 1, day),
                        *values,
                        datetime(2020, 5, 1),
                    )
                )

    rows = sorted(
        plans.score_unusual_months(
            spark, write_source(tmp_path, "device_readings", readings)
        ).collect()
    )
    assert sorted(row.device_id for row in rows) == list(range(150))
    top_anomalies = {row.device_id: row.main_trait.split("_")[0] for row in rows[:3]}
    assert top_anomalies.keys() == {1, 2, 3} and (
        top_anomalies[1],
        top_anomalies[2],
    ) == ("temperature", "battery")
    assert all(
        row.unusual_rank
        == 1 + sum(other.unusual_score > row.unusual_score for other in rows)
        for row in rows
    )


def test_rank_distinguishes_nearly_equal_scores(spark):
    scores = [1.0001, 1.0002, 1.0002, 1.00000001, 1.0, 0.0, 7e12]
    rows = [
        (device_id, date(2020, 1, 1), score) for device_id, score in enumerate(scores)
    ]
    ranked_df = with_rank(
        create_df(
            spark, "device_id bigint, activity_month date, unusual_score double", rows
        )
    )
    assert [row.unusual_rank for row in ranked_df.orderBy("device_id").collect()] == [
        4,
        2,
        2,
        5,
        6,
        7,
        1,
    ]
