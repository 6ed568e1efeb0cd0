"""Test approximate aggregations against exact counts and ranks."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from monthfold import plans
from monthfold.plans.audits import CANDIDATE_KEYS
from tests.odd_tables import edge_case_hits, edge_case_trips
from tests.rows import month_length, make_trip, write_source


def month_and_slot(ts: datetime) -> tuple:
    return ts.date().replace(day=1), month_length(ts) - ts.day


def is_close(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


@pytest.fixture(scope="module")
def trips() -> list[dict]:
    rng = random.Random(4)
    high_volume_trips = [
        make_trip(
            77,
            f"2019-02-{rng.choice([1, 1, 2, 28]):02}",
            rng.lognormvariate(2, 1),
            **dict.fromkeys(cols, zone),
        )
        for zone, cols in (
            (rng.randrange(9000), CANDIDATE_KEYS["route"]) for _ in range(30_000)
        )
    ]
    return edge_case_trips(rng) + high_volume_trips


def test_visitor_estimates_are_within_tolerance(spark, tmp_path):
    rng = random.Random(4)
    start = datetime(2020, 2, 27)
    high_volume_hits = [
        (
            10_000 + n,
            "busy.example",
            rng.randrange(30_000),
            start + timedelta(days=rng.randrange(4)),
            None,
            "/",
            start,
        )
        for n in range(60_000)
    ]
    hits = edge_case_hits(rng) + high_volume_hits
    visitors = defaultdict(lambda: [set() for _ in range(31)])
    for _, site, visitor_id, ts, *_ in hits:
        if None not in (site, visitor_id, ts):
            month, slot = month_and_slot(ts)
            visitors[site, month][slot].add(visitor_id)

    rows = plans.approx_site_visitors(
        spark, write_source(tmp_path, "web_hits", hits)
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(visitors)
    for row in rows:
        daily_ids = visitors[row[:2]]
        assert row.active_days == sum(map(bool, daily_ids))
        assert all(
            is_close(approx, len(ids))
            for approx, ids in zip(row.daily_visitors_array, daily_ids, strict=True)
        )
        assert is_close(row.monthly_visitors, len(set().union(*daily_ids)))


def test_fare_quantiles_are_within_rank_tolerance(spark, tmp_path, trips):
    fares = defaultdict(lambda: [[] for _ in range(31)])
    for row in trips:
        vendor_id = row["vendor_id"]
        ts = row["pickup_datetime"]
        fare = row["fare_amount"]
        if None not in (vendor_id, ts, fare) and not math.isnan(fare):
            month, slot = month_and_slot(ts)
            fares[vendor_id, month][slot].append(fare)

    def is_approx_quantile(
        estimate: float | None, values: list[float], q: float
    ) -> bool:
        if not values:
            return estimate is None
        low_rank = sum(value < estimate for value in values)
        high_rank = sum(value <= estimate for value in values)
        return (
            low_rank < high_rank
            and low_rank <= (q + 0.01) * len(values)
            and high_rank >= (q - 0.01) * len(values)
        )

    rows = plans.approx_fare_quantiles(
        spark, write_source(tmp_path, "trips", trips)
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(fares)
    for row in rows:
        fares_by_day = fares[row[:2]]
        month = sum(fares_by_day, [])
        assert row.fare_count == len(month)
        assert is_approx_quantile(
            row.month_median_fare, month, 0.5
        ) and is_approx_quantile(row.month_p95_fare, month, 0.95)
        for median, day_fares in zip(
            row.daily_median_fares_array, fares_by_day, strict=True
        ):
            assert is_approx_quantile(median, day_fares, 0.5)


def test_estimated_row_counts_are_within_tolerance(spark, tmp_path, trips):
    rows = plans.estimate_compaction_gain(
        spark, write_source(tmp_path, "trips", trips)
    ).collect()
    assert [row.candidate_key for row in rows] == list(CANDIDATE_KEYS)
    for row in rows:
        events = [
            tuple(
                t[name]
                for name in ["pickup_datetime", *CANDIDATE_KEYS[row.candidate_key]]
            )
            for t in trips
        ]
        valid_events = [event for event in events if None not in event]
        assert row.raw_rows == len(valid_events)
        assert is_close(
            row.daily_rows, len({(ts.date(), *key) for ts, *key in valid_events})
        )
        assert is_close(
            row.compact_rows,
            len({(ts.year, ts.month, *key) for ts, *key in valid_events}),
        )
        assert row.row_reduction == row.daily_rows / row.compact_rows
