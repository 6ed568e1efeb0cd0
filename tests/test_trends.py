"""Test non-default window lengths against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from monthfold import compact_monthly
from monthfold.operators.audience import rolling_active_members
from monthfold.operators.layouts import compact_masks
from monthfold.operators.sessions import (
    compact_sessions,
    build_event_spans,
    merge_spans,
)
from monthfold.operators.trends import daily_trend
from monthfold.presets import SITE_HITS, SITE_VISITOR_HITS, TRIP_FARES
from tests.rows import filled_slots, create_df, make_trip

HITS_SCHEMA = "site string, visitor_id bigint, hit_at timestamp_ntz"


@pytest.mark.parametrize("days", [1, 29, 90, 365])
def test_moving_average_spans_multiple_months(spark, days):
    rng = random.Random(days)
    dates = [
        date(2019, rng.choice([1, 2, 3, 5, 6]), rng.randint(1, 28)) for _ in range(80)
    ] + [date(2019, 1, 31)]
    fares = Counter({day: 2.5 * count for day, count in Counter(dates).items()})
    compact_df = compact_monthly(
        create_df(spark, "trips", [make_trip(1, str(day), 2.5) for day in dates]),
        TRIP_FARES,
    )
    rows = daily_trend(compact_df, TRIP_FARES, "fare_amount", days).collect()
    assert len(rows) == 31 + 28 + 31 + 31 + 30
    for _, day, fare, mean, change in rows:
        assert mean == pytest.approx(
            sum(fares[day - timedelta(days=lag)] for lag in range(days)) / days
        )
        assert (fare, change) == (
            fares[day],
            fares[day] - fares[day - timedelta(days=1)],
        )


def test_rolling_active_members_with_custom_windows(spark):
    rng = random.Random(1)
    hits = [
        (
            "a",
            rng.randrange(25),
            datetime(2019, 12, 1) + timedelta(days=rng.randrange(300)),
        )
        for _ in range(200)
    ]
    masks_df = compact_masks(create_df(spark, HITS_SCHEMA, hits), SITE_VISITOR_HITS)
    rows = rolling_active_members(
        masks_df, SITE_VISITOR_HITS, windows=(2, 90)
    ).collect()
    assert sorted(row.activity_date for row in rows) == sorted(
        {ts.date() for *_, ts in hits}
    )
    for _, day, *counts in rows:
        assert counts == [
            len({v for _, v, ts in hits if 0 <= (day - ts.date()).days < window})
            for window in (2, 90)
        ]


def test_sessions_split_when_inactivity_exceeds_gap(spark):
    start = datetime(2020, 1, 31, 23, 0)
    gap = timedelta(minutes=30)
    timestamps = [
        start,
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    hits_df = create_df(
        spark, HITS_SCHEMA, [*(("a", 1, ts) for ts in timestamps), ("a", None, start)]
    )
    rows = sorted(compact_sessions(hits_df, SITE_HITS, "visitor_id").collect())
    assert [tuple(map(filled_slots, row[2:])) for row in rows] == [
        ({0: 4}, {0: 1}),
        ({28: 2}, {28: 1}),
    ]


@pytest.mark.parametrize("minutes", [7, 300])
def test_sessions_for_gaps_that_do_not_evenly_divide_a_day(spark, minutes):
    rng = random.Random(minutes)
    gap = timedelta(minutes=minutes)
    timestamps = sorted(
        datetime(2020, 1, 10) + gap * rng.randrange(-80, 80) / 4 for _ in range(60)
    )
    expected_starts = [
        ts
        for prev_ts, ts in zip([datetime.min, *timestamps], timestamps)
        if ts - prev_ts > gap
    ]
    hits_df = create_df(spark, HITS_SCHEMA, [("a", 1, ts) for ts in timestamps])

    sessions_df = merge_spans(
        build_event_spans(hits_df, SITE_VISITOR_HITS, gap), SITE_VISITOR_HITS, gap
    )
    assert sorted(row.session_start for row in sessions_df.collect()) == expected_starts
    (monthly_row,) = compact_sessions(hits_df, SITE_HITS, "visitor_id", gap).collect()
    assert filled_slots(monthly_row.daily_event_counts_array) == Counter(
        31 - ts.day for ts in timestamps
    )
    assert filled_slots(monthly_row.daily_session_counts_array) == Counter(
        31 - ts.day for ts in expected_starts
    )
