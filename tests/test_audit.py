"""Test that audits detect injected data quality issues."""

from __future__ import annotations

import math
import random
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from monthfold import compact_monthly, daily_rollup, reconcile
from monthfold.operators import audit, joins, trip_rules
from monthfold.presets import TRIP_FARES, TRIPS
from tests.costs import costs
from tests.rows import create_df, make_trip

NAN, INF = float("nan"), float("inf")


def reconciliation_statuses(
    spark, raw, daily, compact, spec=TRIP_FARES, **options
) -> dict:
    """Build each of the three tables from its own trip list, reconcile them and return the status by vendor."""
    raw, daily, compact = (
        create_df(spark, "trips", rows) for rows in (raw, daily, compact)
    )
    report_df = reconcile(
        compact_monthly(compact, spec), daily_rollup(daily, spec), raw, spec, **options
    )
    return {row.vendor_id: row.status for row in report_df.collect()}


def test_reconcile_classifies_discrepancies(spark):
    cases = [
        ([10.0], [10.0], [10.0], "match"),
        ([10.0], [10.0], [10.004], "match"),
        ([None], [None], [0.0], "match"),
        ([NAN], [NAN], [NAN], "match"),
        ([INF], [INF], [INF], "match"),
        ([10.0], [10.0], [10.006], "mismatch"),
        ([10.0], [11.0], [10.0], "mismatch"),
        ([9.996], [10.004], [10.0], "mismatch"),
        ([10.0], [10.0], [NAN], "mismatch"),
        ([10.0], [10.0], [5.0, 5.0], "mismatch"),
        ([10.0], [10.0], [], "missing"),
        ([], [10.0], [], "missing"),
        ([], [], [10.0], "unexpected"),
        ([10.0], [], [10.0], "unexpected"),
    ]
    tables = (
        [
            make_trip(vendor_id, "2019-02-01", fare)
            for vendor_id, case in enumerate(cases)
            for fare in case[table_index]
        ]
        for table_index in range(3)
    )
    assert reconciliation_statuses(spark, *tables) == {
        vendor_id: case[-1] for vendor_id, case in enumerate(cases)
    }


def test_relative_tolerance_allows_only_rounding_errors(spark):
    pairs = [
        (1e12, 1e12 + 0.5),
        (-1e12, -1e12 - 0.5),
        (1e12, 1.001e12),
        (10.0, 10.5),
        (INF, 1.0),
        (INF, -INF),
    ]
    source, modified = (
        [make_trip(n, "2019-02-01", pair[side]) for n, pair in enumerate(pairs)]
        for side in (0, 1)
    )
    statuses = reconciliation_statuses(
        spark, source, source, modified, relative_tolerance=1e-9
    )
    assert [statuses[n] for n in range(len(pairs))] == ["match"] * 2 + ["mismatch"] * 4


def test_tolerance_scales_with_offsetting_amounts(spark):
    def make_trips(*fares_by_vendor):
        return [
            make_trip(n, "2019-02-01", fare)
            for n, fares in enumerate(fares_by_vendor)
            for fare in fares
        ]

    source = make_trips([1e9, -1e9], [1e9, -1e9], [INF, 1.0])
    assert reconciliation_statuses(
        spark, source, source, make_trips([2.0, 0.0], [2.01, 0.0], [1e308, 1.0])
    ) == {
        0: "match",
        1: "mismatch",
        2: "mismatch",
    }


def test_reconcile_compares_every_measure(spark):
    source = [
        make_trip(vendor_id, "2019-02-01") for vendor_id in range(len(TRIPS.measures))
    ]
    corrupted = [
        {**row, measure.source: 1} for row, measure in zip(source, TRIPS.measures)
    ]
    assert set(
        reconciliation_statuses(spark, source, source, corrupted, TRIPS).values()
    ) == {"mismatch"}


def test_reconcile_detects_duplicate_days(spark):
    raw_df = create_df(spark, "trips", [make_trip(1, "2019-02-01", 10.0)] * 2)
    daily_df = daily_rollup(raw_df, TRIP_FARES)
    compact_df = compact_monthly(raw_df, TRIP_FARES)
    assert (
        reconcile(compact_df.union(compact_df), daily_df, raw_df, TRIP_FARES)
        .first()
        .status
        == "mismatch"
    )
    half_count_df = daily_df.withColumn("trip_count", F.lit(1))
    assert (
        reconcile(compact_df, half_count_df.union(half_count_df), raw_df, TRIP_FARES)
        .first()
        .status
        == "mismatch"
    )


def test_layout_check_counts_violations_per_rule(spark):
    one_day = [1] + [0] * 30
    two_days = [1] + [0] * 29 + [1]
    cases = {
        "repeated_keys": [(1, date(2019, 1, 1), one_day, one_day, one_day)] * 2,
        "filled_padding": [(1, date(2019, 2, 1), two_days, two_days, one_day)],
        "mid_month_keys": [(1, date(2019, 3, 9), one_day, one_day, one_day)],
        "wrong_lengths": [(1, date(2019, 4, 1), one_day, one_day, one_day[:30])],
        "null_slots": [(1, date(2019, 5, 1), one_day, one_day, [None] * 31)],
        "wrong_flags": [(1, date(2019, 6, 1), [0] * 31, one_day, one_day)],
        "values_on_idle_days": [(1, date(2019, 7, 1), one_day, one_day, two_days)],
        None: [(1, date(2019, 8, 1), two_days, two_days, two_days)],
    }
    schema = "vendor_id bigint, activity_month date, " + ", ".join(
        f"{c} array<bigint>" for c in TRIP_FARES.columns[2:]
    )
    report_df = audit.check_layout(
        create_df(spark, schema, sum(cases.values(), [])), TRIP_FARES
    ).drop("compact_rows")
    violations = [
        [rule for rule in report_df.columns[1:] if row[rule]]
        for row in sorted(report_df.collect())
    ]
    assert violations == [[rule] if rule else [] for rule in cases]


def test_quality_report_does_not_shuffle_unique_rows(spark):
    # Use random hex strings as notes so that compression cannot hide a large shuffle.
    rng = random.Random(0)
    rows = [
        make_trip(1, "2019-02-01", trip_note=rng.randbytes(250).hex())
        for _ in range(2000)
    ]
    with costs(spark) as metrics:
        (report_row,) = trip_rules.quality_report(
            create_df(spark, "trips", rows + rows[:10])
        ).collect()
    assert (report_row.row_count, report_row.repeated_rows) == (2010, 10)
    assert (
        metrics["shuffleWriteBytes"] < sum(len(row["trip_note"]) for row in rows) / 10
    )


@pytest.mark.parametrize(
    "words", [joins.SIEVE_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_quality_report_compares_rows_exactly(spark, monkeypatch, words):
    monkeypatch.setattr(
        trip_rules, "bloom_filter", partial(joins.bloom_filter, words=words)
    )
    rows = [
        # Spark's hash functions skip nulls, so these two distinct rows collide.
        make_trip(1, "2019-02-01", extra=0.5),
        make_trip(1, "2019-02-01", mta_tax=0.5),
        *(
            make_trip(2, "2019-02-01", fare)
            for fare in (0.0, -0.0, NAN, -NAN, None, None)
        ),
        *(make_trip(3, "2019-02-01", trip_note=note) for note in (None, "", " ")),
        *(
            make_trip(
                4, "2019-02-01", total_amount=-1.0, delivered_on=date(2019, 2, day)
            )
            for day in (5, 5, 6)
        ),
        *(make_trip(5, "2019-02-01", float(i % 300)) for i in range(500)),
        *[make_trip(None, None, None)] * 3,
    ]
    report_df = trip_rules.quality_report(create_df(spark, "trips", rows))
    assert {row.vendor_id: row[2:] for row in report_df.collect()} == {
        1: (2, 0, 0, 0, 0, 2, 0),
        2: (6, 0, 0, 0, 0, 6, 3),
        3: (3, 0, 0, 0, 0, 3, 0),
        4: (3, 0, 0, 3, 3, 3, 1),
        5: (500, 0, 0, 0, 0, 500, 200),
        None: (3, 3, 0, 0, 0, 3, 2),
    }
    assert trip_rules.quality_report(create_df(spark, "trips", [])).collect() == []


@pytest.fixture(scope="module")
def many_months(spark):
    days = [f"2019-{month:02}-{day:02}" for month in range(1, 11) for day in (1, 9)]
    rows = [make_trip(vendor_id, day) for vendor_id in range(200) for day in days]
    return create_df(
        spark, "trips", [*rows, make_trip(None, "2019-01-01"), make_trip(1, None)]
    )


def sample(raw_df, compact_source_df=None, **options) -> dict:
    compact_df = compact_monthly(
        raw_df if compact_source_df is None else compact_source_df, TRIP_FARES
    )
    return {
        row[:2]: row[2:]
        for row in audit.spot_check(compact_df, raw_df, TRIP_FARES, **options).collect()
    }


def test_spot_check_samples_ten_percent_deterministically(many_months):
    sampled = sample(many_months)
    assert abs(len(sampled) - 200) <= 1.5 * math.sqrt(2000)
    assert set(sampled.values()) == {(2, 2, 20.0, 20.0)}
    assert len({month for _, month in sampled}) == 10
    assert sample(many_months.repartition(3).orderBy(F.rand(1))) == sampled
    assert sample(many_months, seed=1).keys() != sampled.keys()


def test_spot_check_detects_missing_days_and_rows(many_months):
    incomplete_df = many_months.filter(
        "vendor_id != 7 AND NOT (vendor_id = 8 AND day(pickup_datetime) = 9)"
    )
    sampled = sample(many_months, incomplete_df, rate=1.0)
    assert len(sampled) == 2000
    assert sampled[7, date(2019, 3, 1)] == (None, 2, None, 20.0)
    assert sampled[8, date(2019, 3, 1)] == (1, 2, 10.0, 20.0)
