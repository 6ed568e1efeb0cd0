"""Tests for detecting, tracing and repairing corruption injected into stored tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from monthfold import FactTables, plans
from monthfold.plans.sql import load_reference_queries
from monthfold.presets import TRIPS
from tests.compare import assert_matches_sql
from tests.rows import append_feed_file, make_trip
from tests.stops import stopped_at

SEPTEMBER = date(2019, 9, 1)
NO_SOURCE = "no source is needed"
TRIP_ROWS = [
    make_trip(vendor, day)
    for vendor in (None, 1, 2, 3, 4)
    for day in ("2019-08-31", "2019-09-30", None)
]


def update_column(
    table, partition: str, vendor_id: int, column: str, value_sql: str
) -> None:
    updated_col = F.expr(f"if(vendor_id = {vendor_id}, {value_sql}, {column})")
    table.rewrite([partition], lambda df: df.withColumn(column, updated_col))


def repair_actions(report_df) -> dict:
    changed_rows = report_df.filter("repair_action != 'unchanged'").collect()
    return {
        (row.vendor_id, row.activity_month.month): row.repair_action
        for row in changed_rows
    }


@pytest.fixture
def damaged(spark, warehouse, tmp_path) -> FactTables:
    """Corrupt vendor 1 in the raw table, vendor 2 in the daily fact and vendor 3 in the compact fact."""
    plans.table_footprint(
        spark, append_feed_file(tmp_path, "trips", TRIP_ROWS), warehouse
    )
    tables = FactTables.of(warehouse, TRIPS)
    update_column(tables.raw, "2019", 1, "fare_amount", "11")
    update_column(tables.daily, "2019-09-01", 2, "trip_date", "DATE '2019-09-29'")
    update_column(
        tables.compact,
        "2019-09-01",
        3,
        "daily_trip_counts_array",
        "transform(daily_trip_counts_array, n -> 2 * n)",
    )
    return tables


def test_corruption_in_each_table_is_detected_traced_and_repaired(
    spark, warehouse, damaged
):
    def get_statuses(**filters) -> dict:
        report_df = plans.reconcile_three_tables(
            spark, NO_SOURCE, warehouse, month=SEPTEMBER, **filters
        )
        return {
            (row.vendor_id, row.trip_date.day): row.status
            for row in report_df.collect()
        }

    baseline = {(None, 30): "missing"} | {
        (vendor, 30): "match" for vendor in (1, 2, 3, 4)
    }
    assert get_statuses() == baseline | {
        (1, 30): "mismatch",
        (2, 29): "missing",
        (2, 30): "unexpected",
        (3, 30): "mismatch",
    }
    assert get_statuses(vendor_id=3) == {(3, 30): "mismatch"}

    sample = plans.spot_check_sample(spark, NO_SOURCE, warehouse, rate=1.0).collect()
    assert len(sample) == 8 and {
        row.vendor_id for row in sample if row[2:] != (1, 1, 10.0, 10.0)
    } == {1, 3}

    trace_df = plans.trace_vendor_month(
        spark, NO_SOURCE, warehouse, vendor_id=2
    ).filter("metric = 'trip_count'")
    slots = {row.reverse_day_index: row[2:] for row in trace_df.collect()}
    assert [slots[0], slots[1], slots[30]] == [
        (date(2019, 9, 30), "active", 1.0, None, 1.0),
        (date(2019, 9, 29), "idle", None, 1.0, 0.0),
        (date(2019, 8, 31), "padding", None, None, 0.0),
    ]
    assert plans.trace_vendor_month(spark, NO_SOURCE, warehouse, vendor_id=99).isEmpty()

    actions = repair_actions(plans.repair_stale_facts(spark, NO_SOURCE, warehouse))
    assert actions == dict.fromkeys([(1, 8), (1, 9), (2, 9), (3, 9)], "updated")
    assert get_statuses() == baseline


def test_interrupted_repair_from_streamed_table_matches_rebuild_after_retry(
    spark, warehouse, tmp_path
):
    before_dir = append_feed_file(
        tmp_path / "before",
        "trips",
        [*TRIP_ROWS, make_trip(None, "2019-01-01"), make_trip(5, "2019-02-01")],
    )
    for job in (plans.build_daily_fact, plans.add_metric_array):
        job(spark, before_dir, warehouse)
    new_trips = [
        make_trip(1, "2019-09-02", float("nan")),
        make_trip(6, "2019-03-01", improvement_surcharge=0.5),
    ]
    after_dir = append_feed_file(
        tmp_path / "after",
        "trips",
        [*TRIP_ROWS, *new_trips, make_trip(None, "2019-04-01"), make_trip(None, None)],
    )
    plans.stream_ingest_trips(spark, after_dir, warehouse)

    def run_repair() -> dict:
        return repair_actions(
            plans.repair_stale_facts(
                spark, NO_SOURCE, warehouse, raw_table="streamed_trips"
            )
        )

    with stopped_at("half moved", "fact_vendor_daily_activity"):
        run_repair()
    assert run_repair() == {(1, 9): "updated", (5, 2): "deleted", (6, 3): "inserted"}
    _, daily_table, compact_table = FactTables.of(warehouse, TRIPS)
    assert_matches_sql(
        daily_table.read(), load_reference_queries()["build_daily_fact"], after_dir
    )
    assert_matches_sql(
        compact_table.read(), load_reference_queries()["add_metric_array"], after_dir
    )

    files = set(tmp_path.glob("warehouse/fact_*/*/*.parquet"))
    assert (
        run_repair() == {}
        and set(tmp_path.glob("warehouse/fact_*/*/*.parquet")) == files
    )
