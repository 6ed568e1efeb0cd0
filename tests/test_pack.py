"""Tests for compaction and expansion: slot positions, null handling, round trips and physical plans."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from monthfold import (
    FactSpec,
    Metric,
    compact_daily,
    compact_monthly,
    daily_rollup,
    expand,
)
from monthfold.operators import densify, layouts
from monthfold.operators.rollup import indexed_daily_rollup
from monthfold.presets import CAMEL_CASE_TRIPS, TRIP_COUNTS, TRIP_FARES, TRIPS
from monthfold.sources.files import read_source
from tests.compare import assert_same_rows
from tests.rows import filled_slots, create_df, physical_plan, make_trip

EDGE_TRIPS = [
    make_trip(2, "2019-01-31 23:59:59", 10.0, passenger_count=1),
    make_trip(2, "2019-01-31 08:00", 7.0, passenger_count=2),
    make_trip(2, "2019-01-01 00:00", 15.0, passenger_count=1),
    make_trip(2, "2019-02-01 00:00", 6.0, passenger_count=3),
    make_trip(2, "2019-02-28 12:00", 12.0),
    make_trip(2, "2019-09-15 10:00", 9.0, passenger_count=1),
    make_trip(2, "2019-09-15 10:05", -9.0, passenger_count=1),
    make_trip(1, "2020-02-29 09:00", 5.0, passenger_count=1),
    make_trip(1, "2020-02-29 09:00", 5.0, passenger_count=1),
    make_trip(None, "2019-01-10 09:00", 4.0, passenger_count=1),
    make_trip(1, None, 3.0, passenger_count=1),
]
EXPECTED_ROWS = {
    (2, date(2019, 1, 1)): (
        {0: 1, 30: 1},
        {0: 2, 30: 1},
        {0: 3, 30: 1},
        {0: 17.0, 30: 15.0},
    ),
    (2, date(2019, 2, 1)): ({0: 1, 27: 1}, {0: 1, 27: 1}, {27: 3}, {0: 12.0, 27: 6.0}),
    (2, date(2019, 9, 1)): ({15: 1}, {15: 2}, {15: 2}, {}),
    (1, date(2020, 2, 1)): ({0: 1}, {0: 2}, {0: 2}, {0: 10.0}),
}
EMPTY_SLOTS = ({}, {}, {}, {})


@pytest.fixture
def trips(spark):
    return create_df(spark, "trips", EDGE_TRIPS)


@pytest.mark.parametrize(
    ("nulls", "unknown_rows"),
    [
        ("blank", {(None, date(2019, 1, 1)): EMPTY_SLOTS, (1, None): EMPTY_SLOTS}),
        ("keep", {(None, date(2019, 1, 1)): ({21: 1}, {21: 1}, {21: 1}, {21: 4.0})}),
        ("drop", {}),
    ],
)
def test_slots_are_reverse_indexed_from_month_end(trips, nulls, unknown_rows):
    rows = compact_monthly(
        trips, TRIPS.only("passenger_count", "fare_amount"), nulls
    ).collect()
    assert {
        row[:2]: tuple(map(filled_slots, row[2:])) for row in rows
    } == EXPECTED_ROWS | unknown_rows
    assert all(
        len(array) == 31 and None not in array for row in rows for array in row[2:]
    )


@pytest.mark.parametrize("nulls", ["blank", "keep", "drop"])
def test_count_only_compaction_matches_full_spec_with_one_shuffle(trips, nulls):
    counts_df = compact_monthly(trips, TRIP_COUNTS, nulls)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan(counts_df), re.MULTILINE))
        == 1
    )
    assert_same_rows(
        counts_df, compact_monthly(trips, TRIPS, nulls).select(TRIP_COUNTS.columns)
    )


@pytest.mark.parametrize(
    ("days", "rows"), [("active", 6), ("calendar", 149), ("slots", 186)]
)
def test_expand_row_count_depends_on_days_mode(trips, days, rows):
    assert expand(compact_monthly(trips, TRIP_FARES), TRIP_FARES, days).count() == rows


def test_padding_slots_map_to_previous_month(trips):
    slots_df = expand(compact_monthly(trips, TRIP_FARES), TRIP_FARES, "slots")
    padding_df = slots_df.filter(
        "activity_month = DATE '2019-02-01' AND trip_date < activity_month"
    )
    assert sorted(
        padding_df.select("reverse_day_index", "trip_date", "trip_count").collect()
    ) == [
        (28, date(2019, 1, 31), 0),
        (29, date(2019, 1, 30), 0),
        (30, date(2019, 1, 29), 0),
    ]


def test_stepwise_compaction_matches_compact_monthly(trips):
    filled_df = densify.zero_fill(
        densify.densify_days(indexed_daily_rollup(trips, TRIPS), TRIPS), TRIPS
    )
    stepwise_df = densify.split_metric_arrays(
        densify.collect_ordered_days(filled_df, TRIPS), TRIPS
    )
    assert_same_rows(stepwise_df, compact_monthly(trips, TRIPS))


def test_sparse_to_dense_matches_compact_monthly(trips):
    dense_df = layouts.sparse_to_dense(
        layouts.compact_sparse(trips, TRIP_FARES), TRIP_FARES
    )
    assert_same_rows(dense_df, compact_monthly(trips, TRIP_FARES, "drop"))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    events=st.lists(
        st.tuples(
            st.integers(1, 3),
            st.datetimes(datetime(2019, 12, 1), datetime(2021, 3, 31)),
            st.integers(-9, 9),
        ),
        max_size=60,
    )
)
def test_compact_expand_round_trip(spark, events):
    counts, fares = Counter(), Counter()
    for vendor_id, time, fare in events:
        counts[vendor_id, time.date()] += 1
        fares[vendor_id, time.date()] += fare
    raw_df = create_df(
        spark,
        "trips",
        [
            make_trip(vendor_id, time.isoformat(), fare)
            for vendor_id, time, fare in events
        ],
    )
    daily_rows = (
        expand(compact_monthly(raw_df, TRIP_FARES), TRIP_FARES)
        .drop("activity_month")
        .collect()
    )
    assert sorted(daily_rows) == sorted(
        (*key, count, fares[key]) for key, count in counts.items()
    )


def test_compaction_supports_custom_keys_metrics_and_time_column(spark):
    sales_spec = FactSpec(
        entity="shelf",
        keys=("shop name", "aisle"),
        time="sold_at",
        count=Metric.count("sales", "daily sales", label="sales"),
        measures=(
            Metric.sum("net price", "daily prices", "decimal(12,2)"),
            Metric.sum("kg", "daily_kg", "bigint"),
        ),
        flags=False,
    )
    raw_df = spark.sql("""
        SELECT 'Süd' AS `shop name`, 4 AS aisle, 0.10 AS `net price`, 0.6D AS kg,
            explode(array(TIMESTAMP '2021-03-01 03:00:00Z', TIMESTAMP '2021-02-28 12:00:00Z')) AS sold_at
        """)
    (row,) = compact_monthly(raw_df, sales_spec).collect()
    # Both timestamps fall on February 28 in the session time zone, and the weights are summed before casting.
    assert row[:3] == ("Süd", 4, date(2021, 2, 1))
    assert list(map(filled_slots, row[3:])) == [{0: 2}, {0: Decimal("0.20")}, {0: 1}]


def test_camel_case_columns_produce_same_facts(trips):
    raw_df = trips.select(TRIPS.sources).toDF(*CAMEL_CASE_TRIPS.sources)
    daily_df = daily_rollup(raw_df, CAMEL_CASE_TRIPS)
    assert daily_df.columns[3:6] == [
        "trip_count",
        "total_passengerCount",
        "total_tripDistance",
    ]
    compact_df = compact_monthly(raw_df, CAMEL_CASE_TRIPS)
    assert_same_rows(
        compact_df.withColumnRenamed("vendorID", "vendor_id"),
        compact_monthly(trips, TRIPS),
    )


def test_compact_daily_rejects_duplicate_days(trips):
    daily_df = daily_rollup(trips, TRIP_FARES)
    with pytest.raises(PySparkException, match="more than one row"):
        compact_daily(
            daily_df.union(daily_df.filter(F.col("vendor_id") == 1)), TRIP_FARES
        ).collect()


def test_compaction_uses_single_pruned_scan_and_partial_aggregation(spark, odd_dir):
    plan = physical_plan(
        compact_monthly(read_source(spark, odd_dir, "trips"), TRIP_FARES)
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert [op for op in operators if op != "Project"][:3] == [
        "Scan",
        "HashAggregate",
        "Exchange",
    ]
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert "Join" not in plan
    assert (
        "ReadSchema: struct<vendor_id:bigint,pickup_datetime:timestamp_ntz,fare_amount:double>"
        in plan
    )


def test_invalid_arguments_fail_fast(trips):
    with pytest.raises(ValueError, match="unknown metric"):
        TRIPS.only("fare")
    with pytest.raises(ValueError, match="used twice"):
        TRIPS.plus(TRIPS.metric("extra"))
    with pytest.raises(ValueError, match="non-empty tuple"):
        TRIPS.per("nobody")
    with pytest.raises(ValueError, match="nulls must be"):
        compact_monthly(trips, TRIPS, "zero")
    with pytest.raises(ValueError, match="days must be"):
        expand(compact_monthly(trips, TRIPS), TRIPS, "all")
