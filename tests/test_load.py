"""Test full loads, validated loads and lookups on stored tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from monthfold import Table, Warehouse, plans
from monthfold.operators import lookup, rebuild
from monthfold.plans.sql import load_reference_queries
from monthfold.presets import CAMEL_CASE_TRIPS, PUBLISHED_COLUMNS, TRIPS
from monthfold.sources.files import read_source
from tests.compare import assert_matches_sql, assert_same_rows
from tests.costs import costs
from tests.rows import create_df, physical_plan, make_trip, write_source

TRIP_ROWS = [
    *(
        make_trip(2, f"2019-09-{day:02} {hour:02}:00")
        for day in (30, 1, 17, 9)
        for hour in (23, 0)
    ),
    make_trip(2, "2019-08-31 23:59:59"),
    make_trip(2, "2019-10-01"),
    make_trip(2, "2009-01-05"),
    make_trip(3, "2019-09-02"),
    make_trip(None, "2019-09-02"),
    make_trip(2, None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("data"), "trips", TRIP_ROWS)


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loaded")
    warehouse = Warehouse(spark, str(folder))
    rebuild.rebuild(warehouse, read_source(spark, data_dir, "trips"), TRIPS)
    return warehouse, folder


def scan_detail(df, label: str) -> str:
    return re.search(rf"{label}: (.*)", physical_plan(df))[1]


@pytest.mark.parametrize(
    ("job", "column", "rows", "partition"),
    [
        (plans.drill_down_month, "trip_date", 4, r"activity_month#\d+ = 2019-09-01"),
        (plans.lookup_daily_month, "trip_date", 4, r"partition_month#\d+ = 2019-09-01"),
        (plans.lookup_raw_month, "pickup_datetime", 8, r"year#\d+ <?= 2019"),
    ],
)
def test_lookups_are_sorted_and_prune_partitions(
    spark, loaded, job, column, rows, partition
):
    result_df = job(spark, "no source is needed", loaded[0])
    values = [row[column] for row in result_df.collect()]
    assert len(values) == rows and values == sorted(values)
    assert re.search(partition, scan_detail(result_df, "PartitionFilters"))
    assert "EqualTo(vendor_id,2)" in scan_detail(result_df, "PushedFilters")


def test_lookups_filter_by_vendor_and_month(spark, loaded, data_dir):
    def lookup_months(vendor_id, month):
        result_df = plans.lookup_compact_month(
            spark, data_dir, loaded[0], vendor_id, month
        )
        return [row.activity_month for row in result_df.collect()]

    assert lookup_months(3, date(2019, 9, 20)) == [date(2019, 9, 1)]
    assert lookup_months(3, date(2009, 1, 1)) == []


def test_numeric_lookup_matches_string_key_among_non_numeric_keys(spark):
    df = create_df(
        spark, "vendor_id string, trips bigint", [("CMT", 1), ("2", 2), (None, 3)]
    )
    assert lookup.filter_entity(df, TRIPS, 2).collect() == [("2", 2)]
    assert lookup.preview(df, 2, order_by=[1]).collect() == [(None, 3), ("2", 2)]


def test_footprint_matches_file_system(spark, loaded, data_dir):
    _, folder = loaded
    warehouse = Warehouse(spark, str(folder), database="footprint_in_a_new_catalog")
    report = {
        row.table_name: row
        for row in plans.table_footprint(spark, data_dir, warehouse).collect()
    }
    assert {
        name: (row.row_count, row.row_reduction) for name, row in report.items()
    } == {
        "trips": (14, 10 / 14),
        "fact_vendor_daily_activity": (10, 1.0),
        "fact_vendor_activity": (7, 10 / 7),
    }
    for name, row in report.items():
        assert row.size_bytes == sum(
            file.stat().st_size for file in (folder / name).rglob("*.parquet")
        )
        assert (row.size_mb, row.size_gb) == (round(row.size_bytes / 2**20, 2), 0.0)


def test_builds_daily_fact_from_raw_table(spark, loaded, data_dir):
    daily_df = plans.build_daily_fact(
        spark, "no source is needed", raw_table=loaded[0].name_of("trips")
    )
    assert_matches_sql(daily_df, load_reference_queries()["build_daily_fact"], data_dir)


def test_full_load_supports_camel_case_columns(spark, loaded, data_dir, warehouse):
    events_df = (
        read_source(spark, data_dir, "trips")
        .select(TRIPS.sources)
        .toDF(*CAMEL_CASE_TRIPS.sources)
    )
    tables = rebuild.rebuild(warehouse, events_df, CAMEL_CASE_TRIPS)
    totals_df = rebuild.verified_totals(tables, CAMEL_CASE_TRIPS)
    assert_matches_sql(
        totals_df, load_reference_queries()["rebuild_all_tables"], data_dir
    )

    daily_df = lookup.drill_down(
        tables.compact.read(), CAMEL_CASE_TRIPS, 2, date(2019, 9, 1)
    )
    assert_same_rows(
        daily_df.withColumnRenamed("vendorID", "vendor_id"),
        plans.drill_down_month(spark, "", loaded[0]),
    )
    september_clause = f"FROM {tables.daily.sql_name} WHERE vendorID = 2 AND activity_month = '2019-09-01'"
    assert spark.sql(f"SELECT sum(total_fareAmount) {september_clause}").first() == (
        80.0,
    )


def test_failed_rebuild_resumes_after_last_completed_table(
    spark, data_dir, tmp_path, monkeypatch
):
    original_replace = Table.replace
    write_attempts = []

    def fail_first_daily_write(table, *args, **kwargs):
        if not table.name.endswith("_deliveries"):
            write_attempts.append(table.name)
        if write_attempts == ["trips", "fact_vendor_daily_activity"]:
            raise RuntimeError("stopped on purpose")
        return original_replace(table, *args, **kwargs)

    def run_rebuild():
        return plans.rebuild_all_tables(
            spark, data_dir, str(tmp_path), "orc", database="rebuilt", run_id="monday"
        )

    monkeypatch.setattr(Table, "replace", fail_first_daily_write)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        run_rebuild()
    assert_matches_sql(
        run_rebuild(), load_reference_queries()["rebuild_all_tables"], data_dir
    )
    assert write_attempts[2:] == ["fact_vendor_daily_activity", "fact_vendor_activity"]
    assert spark.sql("SELECT count(*) FROM rebuilt.fact_vendor_activity").first() == (
        7,
    )


def test_rebuild_fails_on_reconciliation_mismatch(spark, data_dir, monkeypatch):
    compact_daily = rebuild.compact_daily
    monkeypatch.setattr(
        rebuild,
        "compact_daily",
        lambda df, spec: compact_daily(df.filter("vendor_id != 3"), spec),
    )
    with pytest.raises(RuntimeError, match="disagree.*vendor_id=3"):
        plans.rebuild_all_tables(spark, data_dir)


def write_published_trips(spark, folder, rows) -> str:
    create_df(spark, "trips", rows).withColumnsRenamed(PUBLISHED_COLUMNS).write.parquet(
        str(folder / "published")
    )
    return str(folder / "published")


def test_published_totals_do_not_require_extra_scan(spark, tmp_path):
    rows = [
        *[make_trip(2, "2019-09-01", improvement_surcharge=0.25)] * 500,
        make_trip(2, "2019-09-30", None),
        make_trip(2, "2019-10-01", -4.0, improvement_surcharge=-0.5),
        make_trip(2, None, improvement_surcharge=1.0),
        make_trip(None, "2019-09-01", improvement_surcharge=2.0),
        make_trip(None, "2019-09-02"),
        *[make_trip(None, None)] * 2,
    ]
    folder = write_published_trips(spark, tmp_path, rows)
    with costs(spark) as metrics:
        totals = plans.load_published_files(spark, folder).collect()
    assert {row[:2]: (*row[2:6], row.fare_amount) for row in totals} == {
        ("2", date(2019, 9, 1)): (501, 125.0, 2, 501, 5000.0),
        ("2", date(2019, 10, 1)): (1, -0.5, 1, 1, -4.0),
        ("2", None): (1, 1.0, 1, 0, 0.0),
        (None, date(2019, 9, 1)): (2, 2.0, 2, 0, 0.0),
        (None, None): (2, 0.0, 1, 0, 0.0),
    }
    # One scan each to ingest the trips, aggregate them by day and reconcile the fact tables against them.
    assert metrics["inputRecords"] // len(rows) == 3


def test_published_load_handles_empty_files(spark, tmp_path):
    assert (
        plans.load_published_files(
            spark, write_published_trips(spark, tmp_path, [])
        ).collect()
        == []
    )


def test_published_load_reports_date_of_reconciliation_mismatch(
    spark, tmp_path, monkeypatch
):
    rollup = rebuild.daily_rollup
    monkeypatch.setattr(
        rebuild,
        "daily_rollup",
        lambda df, spec: rollup(df, spec).filter("day(trip_date) != 17"),
    )
    with pytest.raises(
        RuntimeError,
        match=r"disagree.*vendorID=2, trip_date=datetime.date\(2019, 9, 17\)",
    ):
        plans.load_published_files(
            spark, write_published_trips(spark, tmp_path, TRIP_ROWS)
        )


def test_validated_load_deduplicates_and_quarantines_trips(spark, warehouse, tmp_path):
    valid_trip = make_trip(1, "2019-03-05")
    rows = [
        valid_trip,
        valid_trip,
        {**valid_trip, "delivered_on": date(2019, 6, 1)},
        {**valid_trip, "trip_note": ""},
        {**valid_trip, "delivered_on": date(2019, 3, 4)},
        make_trip(1, "2008-12-31 23:59:59"),
        make_trip(None, "2019-03-05"),
        make_trip(1, None),
    ]
    (compact_row,) = plans.compact_validated_trips(
        spark, write_source(tmp_path, "trips", rows), warehouse
    ).collect()
    assert sum(compact_row.daily_trip_counts_array) == 2
    reason_counts_df = (
        spark.table(warehouse.name_of("quarantined_trips"))
        .groupBy("reject_reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "stray_pickup": 2,
        "null_vendor": 1,
        "null_pickup": 1,
    }


def test_validated_load_reports_missing_columns_and_type_mismatches(
    spark, data_dir, tmp_path
):
    trips_df = (
        read_source(spark, data_dir, "trips")
        .drop("extra")
        .withColumn("vendor_id", F.lit("2"))
    )
    trips_df.write.parquet(str(tmp_path / "trips.parquet"))
    with pytest.raises(
        ValueError,
        match="vendor_id: expected bigint, found string; extra: .* no such column",
    ):
        plans.compact_validated_trips(spark, str(tmp_path))


def test_dense_day_grid_filters_by_vendor_and_month(spark, data_dir):
    grid = plans.dense_day_grid(
        spark, data_dir, vendor_id=2, month=date(2019, 9, 1)
    ).collect()
    assert len(grid) == 31
    assert {
        row.reverse_day_index: row.trip_count for row in grid if row.trip_count
    } == {0: 2, 13: 2, 21: 2, 29: 2}
