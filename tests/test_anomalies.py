"""Test outlier and level shift detection against brute-force references that use exact fractions."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta
from fractions import Fraction

import pytest

from monthfold import compact_monthly
from monthfold.operators.anomalies import clipped_baselines, daily_anomalies
from monthfold.operators.shifts import level_shifts
from monthfold.presets import TRIP_COUNTS, TRIP_FARES
from tests.rows import compact_counts, create_df, month_length, make_trip

APRIL = date(2019, 4, 1)


def sum_squared_errors(values) -> Fraction:
    return sum(value * value for value in values) - Fraction(
        sum(values) ** 2, len(values)
    )


def expected_outliers(counts: dict[date, int], z: Fraction = Fraction(3)) -> list[date]:
    mean = Fraction(sum(counts.values()), len(counts))
    variance = sum_squared_errors(counts.values()) / len(counts)
    return [
        day for day, count in counts.items() if (count - mean) ** 2 > z * z * variance
    ]


def counts_by_date(month: date, counts: list[int]) -> dict[date, int]:
    return {
        month + timedelta(days=day): [*counts, *[0] * 31][day]
        for day in range(month_length(month))
    }


@pytest.fixture(scope="module")
def months() -> dict:
    rng = random.Random(3)
    rows = {
        (-1, APRIL): [7, 7, 7],
        (-2, APRIL): [10**12] * 3,
        (-3, APRIL): [10**12, 10**12, 10**12 + 1],
        (-4, APRIL): [5] * 30,
        (-5, APRIL): [5] * 29,
        (-6, APRIL): [4**power for power in range(21)],
    }
    for vendor_id in range(150):
        month = date(rng.choice([2019, 2020]), rng.randint(1, 4), 1)
        rows[vendor_id, month] = [
            int(rng.paretovariate(rng.choice([1, 3]))) - 1 for _ in range(31)
        ]
    return rows


@pytest.mark.parametrize("z", ["3", "1.5"])
def test_anomalies_match_brute_force(spark, months, z):
    anomalies = daily_anomalies(
        compact_counts(spark, months), TRIP_COUNTS, z=float(z)
    ).collect()
    assert sorted(row[:2] for row in anomalies) == sorted(
        (vendor_id, day)
        for (vendor_id, month), counts in months.items()
        for day in expected_outliers(counts_by_date(month, counts), Fraction(z))
    )


def test_z_score_threshold_is_exclusive(spark, months):
    anomalies_df = daily_anomalies(compact_counts(spark, months), TRIP_COUNTS).filter(
        "vendor_id BETWEEN -5 AND -1"
    )
    assert sorted(row[:2] for row in anomalies_df.collect()) == [
        (-5, date(2019, 4, 30)),
        (-3, date(2019, 4, 3)),
    ]


def test_detects_fare_amount_anomalies(spark):
    trips = [
        make_trip(1, f"2019-04-{day:02}", 900.5 if day == 12 else 10.25)
        for day in range(1, 31)
    ]
    compact_df = compact_monthly(create_df(spark, "trips", trips), TRIP_FARES)
    assert [
        row[1:3]
        for row in daily_anomalies(compact_df, TRIP_FARES, "fare_amount").collect()
    ] == [(date(2019, 4, 12), 900.5)]


def test_sigma_clipping_matches_brute_force(spark, months):
    rows = clipped_baselines(compact_counts(spark, months), TRIP_COUNTS).collect()
    assert len(rows) == len(months) and max(row.rounds for row in rows) > 10
    for row in rows:
        counts, removed, iterations = (
            counts_by_date(row.activity_month, months[row[:2]]),
            [],
            0,
        )
        while outliers := expected_outliers(counts):
            counts = {
                day: count for day, count in counts.items() if day not in outliers
            }
            removed = removed + outliers
            iterations = iterations + 1
        assert (row.rounds, row.outlier_dates) == (iterations, sorted(removed))
        assert row.baseline_mean == pytest.approx(statistics.mean(counts.values()))
        assert row.baseline_stddev == pytest.approx(
            statistics.pstdev(counts.values()), rel=1e-9, abs=0
        )


def expected_segments(series: list[int]) -> list[list[int]]:
    splits = [
        (sum_squared_errors(series[:i]) + sum_squared_errors(series[i:]), i)
        for i in range(28, len(series) - 27)
    ]
    if not splits or min(splits)[0] >= Fraction(9, 10) * sum_squared_errors(series):
        return [series]
    _, best_split = min(splits)
    return expected_segments(series[:best_split]) + expected_segments(
        series[best_split:]
    )


def test_level_shifts_match_brute_force(spark):
    rng = random.Random(5)
    thirty_day_months = [date(2019, month, 1) for month in (4, 6, 9, 11)]
    histories = {
        -1: dict(zip(thirty_day_months, [[1] * 30, [9] * 30, [1] * 30])),
        -2: dict(zip(thirty_day_months, [[3] * 30] * 4)),
        -3: dict(zip(thirty_day_months, [[10**15] * 30, [10**15 + 1] * 30])),
        -4: {APRIL: [1] * 15 + [50] * 15},
        # Two 28-day months allow only one split. It reduces the squared error by exactly 10%, so it is rejected.
        -5: {date(2018, 2, 1): [0, 6] * 14, date(2019, 2, 1): [2, 8] * 14},
        -6: dict(zip(thirty_day_months, [[5] * 29 + [3], [3] + [1] * 29])),
    }
    for vendor_id in range(40):
        level, histories[vendor_id] = rng.randint(1, 9), {}
        for month in sorted(rng.sample(range(1, 13), rng.randint(2, 9))):
            level = rng.choice([level, level, rng.randint(1, 20)])
            histories[vendor_id][date(2020, month, 1)] = [
                rng.randint(0, level) for _ in range(31)
            ]

    expected = {}
    for vendor_id, history in histories.items():
        days = {
            day: count
            for month, counts in history.items()
            for day, count in counts_by_date(month, counts).items()
        }
        segments = expected_segments(list(days.values()))
        offset = 0
        for before, after in zip(segments, segments[1:]):
            offset += len(before)
            expected[vendor_id, list(days)[offset]] = pytest.approx(
                (statistics.mean(before), statistics.mean(after))
            )

    rows = {
        (vendor, month): counts
        for vendor, history in histories.items()
        for month, counts in history.items()
    }
    shifts = level_shifts(compact_counts(spark, rows), TRIP_COUNTS).collect()
    assert {row[:2]: row[2:] for row in shifts} == expected
    assert {row.vendor_id for row in shifts if row.vendor_id < 0} == {-1, -3, -6}
