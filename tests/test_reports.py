"""Tests for reports, using small inputs and manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

from monthfold import plans
from tests.rows import filled_slots, make_trip, write_source

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2020, month, 1) for month in range(1, 6))


def test_tier_totals_use_tier_effective_on_trip_date(spark, tmp_path):
    tier_changes = [
        (1, 1, date(2020, 1, 10), "tin"),
        (3, 1, date(2020, 1, 20), "gold"),
        (2, 1, date(2020, 1, 20), "iron"),
    ]
    write_source(
        tmp_path, "vendor_tiers", [*tier_changes, (4, 2, date(2019, 1, 1), "gold")]
    )
    trips = [
        make_trip(1, f"2020-01-{day:02}", float(day)) for day in (9, 10, 19, 20)
    ] + [make_trip(2, "2020-01-20", 1.0)]
    rows = plans.tier_history_totals(
        spark, write_source(tmp_path, "trips", trips)
    ).collect()
    assert {
        row.tier: (row.vendor_count, *map(filled_slots, row[3:])) for row in rows
    } == {
        None: (1, {22: 1}, {22: 9.0}),
        "tin": (1, {21: 1, 12: 1}, {21: 10.0, 12: 19.0}),
        "gold": (2, {11: 2}, {11: 21.0}),
    }


def test_churn_counts_new_retained_returned_and_lost_vendors(spark, tmp_path):
    active_months = {1: [1, 2, 4], 2: [1], 3: [2, 2], None: [3]}
    trips = [
        make_trip(vendor, f"2020-0{month}-15")
        for vendor, months in active_months.items()
        for month in months
    ]
    assert sorted(
        plans.vendor_churn(spark, write_source(tmp_path, "trips", trips)).collect()
    ) == [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 2, 1, 1, 0, 1),
        (MARCH, 0, 0, 0, 0, 2),
        (APRIL, 1, 0, 0, 1, 0),
        (MAY, 0, 0, 0, 0, 1),
    ]


def test_retention_counts_days_since_first_visit(spark, tmp_path):
    visits = [
        (1, 1, 30),
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 5),
        (2, 1, 6),
        (2, 1, 7),
        (3, 2, 1),
    ]
    hits = [
        (n, "a.example", visitor, datetime(2020, month, day))
        for n, (visitor, month, day) in enumerate(visits)
    ]
    report_df = plans.visitor_retention(spark, write_source(tmp_path, "web_hits", hits))
    assert sorted(row[1:] for row in report_df.collect()) == [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 0.5),
        (JANUARY, 2, 2, 2, 1.0),
        (FEBRUARY, 0, 1, 1, 1.0),
    ]


def test_yearly_arrays_have_no_padding_between_months(spark, tmp_path):
    trips = [
        make_trip(1, f"{year}-{day}")
        for year in (2019, 2020)
        for day in ("01-01", "02-28", "03-01", "12-31")
    ]
    yearly_rows = plans.repack_yearly(
        spark, write_source(tmp_path, "trips", trips)
    ).collect()
    assert {len(row.daily_trip_counts_array) for row in yearly_rows} == {366}
    assert {
        row.activity_year: list(filled_slots(row.daily_fare_amounts_array))
        for row in yearly_rows
    } == {
        2019: [0, 305, 306, 364],
        2020: [0, 305, 307, 365],
    }


def test_peak_low_and_median_use_calendar_days(spark, tmp_path):
    counts = dict.fromkeys(range(1, 15), 1) | {5: 3, 9: 3}
    trips = [
        make_trip(1, f"2019-02-{day:02}")
        for day, count in counts.items()
        for _ in range(count)
    ]
    (row,) = plans.peak_days(spark, write_source(tmp_path, "trips", trips)).collect()
    assert row[2:] == (date(2019, 2, 5), 3, date(2019, 2, 15), 0, 0.5)


def test_subtotals_count_distinct_vendors_per_group(spark, tmp_path):
    write_source(tmp_path, "dim_vendor", [(1, "one", "van"), (2, "two", "van")])
    trips = [
        make_trip(1, "2020-01-01", 2.0),
        make_trip(1, "2020-02-01", 4.0),
        make_trip(2, "2020-02-01", None, tip_amount=1.0),
    ]
    report_df = plans.fleet_class_subtotals(
        spark,
        write_source(tmp_path, "trips", [*trips, make_trip(9, "2020-01-01", 6.0)]),
    )
    assert set(report_df.collect()) == {
        ("month", "van", 2020, JANUARY, 1, 1, 2.0, 0.0, 2.0),
        ("month", "van", 2020, FEBRUARY, 2, 2, 4.0, 1.0, 2.0),
        ("month", None, 2020, JANUARY, 1, 1, 6.0, 0.0, 6.0),
        ("year", "van", 2020, None, 2, 3, 6.0, 1.0, 2.0),
        ("year", None, 2020, None, 1, 1, 6.0, 0.0, 6.0),
        ("class", "van", None, None, 2, 3, 6.0, 1.0, 2.0),
        ("class", None, None, None, 1, 1, 6.0, 0.0, 6.0),
        ("all", None, None, None, 3, 4, 12.0, 1.0, 3.0),
    }


def test_change_feed_lists_added_removed_and_changed_days(spark, tmp_path):
    late = {"delivered_on": JANUARY}
    trips = [
        make_trip(1, "2019-02-14", 1.0),
        make_trip(1, "2019-02-15", 2.0),
        make_trip(1, "2019-02-16", 3.0),
    ]
    trips += [
        make_trip(1, "2019-02-16", 4.0, **late),
        make_trip(2, "2019-02-16", 5.0, **late),
        make_trip(2, "2019-02-01", **late),
    ]
    assert sorted(
        plans.diff_compact_versions(
            spark, write_source(tmp_path, "trips", trips)
        ).collect()
    ) == [
        (1, date(2019, 2, 14), "removed", 1, 0, 1.0, 0.0),
        (1, date(2019, 2, 16), "changed", 1, 2, 3.0, 7.0),
        (2, date(2019, 2, 16), "added", 0, 1, 0.0, 5.0),
    ]


def test_terminal_activity_includes_days_without_trips(spark, tmp_path):
    write_source(tmp_path, "dim_device", [(1, 7), (2, 7), (3, None)])
    readings = [
        (1, 1, 31, 2.0),
        (1, 1, 31, 2.0),
        (2, 1, 31, None),
        (3, 2, 31, 3.0),
        (4, 2, 30, 1.0),
        (5, 3, 30, 9.0),
    ]
    rows = [
        (reading_id, device_id, datetime(2020, 1, day), energy)
        for reading_id, device_id, day, energy in readings
    ]
    write_source(
        tmp_path, "device_readings", [*rows, (6, 1, datetime(2020, 2, 29), 4.0)]
    )
    trips = [
        make_trip(7, day)
        for day in ("2020-01-31", "2020-01-29", "2020-01-28", "2020-03-01")
    ]
    monthly_rows = sorted(
        plans.vendor_terminal_activity(
            spark, write_source(tmp_path, "trips", trips)
        ).collect()
    )
    assert [
        (*row[:2], *map(filled_slots, row[2:5]), *row[5:]) for row in monthly_rows
    ] == [
        (7, JANUARY, {0: 2, 1: 1}, {0: 5.0, 1: 1.0}, {0: 1, 2: 1, 3: 1}, 1, 2, 2.0),
        (7, FEBRUARY, {0: 1}, {0: 4.0}, {}, 1, 0, None),
    ]
