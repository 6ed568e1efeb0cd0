"""Test that updates to stored compact tables handle reruns, failures and out-of-order data."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from monthfold import plans
from monthfold.plans.sql import load_reference_queries
from tests.compare import assert_matches_sql
from tests.rows import filled_slots, append_feed_file, make_trip, write_source
from tests.stops import stopped_at

LATE_DELIVERY = {"delivered_on": date(2020, 6, 1)}
TRIP_ROWS = [
    make_trip(1, "2019-01-20"),
    make_trip(1, "2019-02-14", improvement_surcharge=0.25),
    make_trip(1, "2019-02-15"),
    make_trip(2, "2019-02-01"),
    make_trip(1, "2019-09-30"),
    make_trip(1, "2019-09-30", **LATE_DELIVERY),
    make_trip(3, "2019-09-02", **LATE_DELIVERY),
    make_trip(1, "2020-03-30"),
    make_trip(1, "2020-03-31", **LATE_DELIVERY),
    make_trip(2, "2020-04-02"),
    make_trip(None, "2020-04-02"),
]


def make_restatement(
    restatement_id: int,
    vendor_id: int,
    day: str,
    trip_count: int | None,
    issued_day: int,
) -> tuple:
    kind = "void" if trip_count is None else "set"
    return (
        restatement_id,
        vendor_id,
        date.fromisoformat(day),
        kind,
        trip_count,
        None,
        datetime(2020, 5, issued_day),
    )


def counts_by_row(df) -> dict:
    return {
        (row.vendor_id, row.activity_month): filled_slots(row.daily_trip_counts_array)
        for row in df.collect()
    }


@pytest.fixture
def data_dir(tmp_path):
    restatements = [
        make_restatement(1, 1, "2019-01-20", None, 1),
        make_restatement(2, 2, "2019-02-28", 4, 1),
    ]
    write_source(tmp_path / "data", "day_restatements", restatements)
    return write_source(tmp_path / "data", "trips", TRIP_ROWS)


def test_reloading_corrected_day_overwrites_only_its_slot(spark, warehouse, tmp_path):
    original = [
        make_trip(1, "2020-03-30"),
        make_trip(1, "2020-03-31"),
        make_trip(2, "2020-03-31"),
    ]
    corrected = [make_trip(3, "2020-03-31"), make_trip(3, "2020-03-30")]
    plans.append_nightly_slots(
        spark, write_source(tmp_path / "first", "trips", original), warehouse, days=1
    )
    df = plans.append_nightly_slots(
        spark, write_source(tmp_path / "second", "trips", corrected), warehouse, days=1
    )
    assert counts_by_row(df) == {
        (1, date(2020, 3, 1)): {1: 1},
        (3, date(2020, 3, 1)): {0: 1},
    }


def test_late_trips_accumulate_across_batches(spark, warehouse, data_dir, tmp_path):
    plans.merge_late_trips(spark, data_dir, warehouse)
    batch_dir = write_source(
        tmp_path / "later",
        "trips",
        [
            make_trip(1, "2019-09-30", **LATE_DELIVERY),
            make_trip(3, "2019-09-30", **LATE_DELIVERY),
        ],
    )
    september_df = plans.merge_late_trips(spark, batch_dir, warehouse).filter(
        "activity_month = DATE '2019-09-01'"
    )
    rows = september_df.selectExpr(
        "vendor_id", "daily_trip_counts_array[0]", "late_trips", "merge_action"
    ).collect()
    assert sorted(rows) == [(1, 3, 2, "updated"), (3, 1, 2, "inserted")]


def test_out_of_order_restatement_does_not_overwrite_newer_value(
    spark, warehouse, tmp_path
):
    first = [
        make_restatement(1, 1, "2019-01-31", 7, issued_day=9),
        make_restatement(2, 2, "2019-01-31", None, issued_day=9),
    ]
    second = [
        make_restatement(3, 1, "2019-01-31", 5, issued_day=2),
        make_restatement(4, 2, "2019-01-30", 6, issued_day=2),
    ]
    invalid = make_restatement(5, 1, "2019-01-31", 0, issued_day=20)
    write_source(
        tmp_path / "first",
        "trips",
        [make_trip(1, "2019-01-31"), make_trip(2, "2019-01-31")],
    )
    for batch_name, rows in (("first", first), ("second", second)):
        batch_dir = write_source(
            tmp_path / batch_name, "day_restatements", [*rows, invalid]
        )
        df = plans.upsert_day_restatements(spark, batch_dir, warehouse)
    assert counts_by_row(df) == {
        (1, date(2019, 1, 1)): {0: 7},
        (2, date(2019, 1, 1)): {1: 6},
    }
    assert dict(df.select("vendor_id", "restated_days").collect()) == {1: 1, 2: 2}
    assert [
        row.restatement_id
        for row in spark.table(warehouse.name_of("quarantined_restatements")).collect()
    ] == [5]


def test_retention_deletes_expired_files_without_reading_source(
    spark, warehouse, data_dir, tmp_path
):
    plans.expire_old_days(spark, data_dir, warehouse, keep_from=date(2019, 1, 1))
    df = plans.expire_old_days(
        spark, "no source is needed", warehouse, keep_from=date(2020, 3, 31)
    )
    assert counts_by_row(df) == {
        (1, date(2020, 3, 1)): {0: 1},
        (2, date(2020, 4, 1)): {28: 1},
    }
    assert not list(
        tmp_path.glob(
            "warehouse/fact_vendor_fares_retained/activity_month=2019*/*.parquet"
        )
    )


def test_main_fact_table_supports_sequential_maintenance_jobs(
    spark, warehouse, tmp_path
):
    rows = TRIP_ROWS + [
        make_trip(None, day) for day in ("2019-02-20", "2019-09-05", "2020-03-01")
    ]
    initial_dir = write_source(
        tmp_path / "early",
        "trips",
        [row for row in rows if row["delivered_on"] < date(2020, 4, 1)],
    )
    full_dir = write_source(tmp_path / "everything", "trips", rows)
    plans.add_metric_array(spark, initial_dir, warehouse)
    for job in (
        plans.append_nightly_slots,
        plans.backfill_month,
        plans.expire_old_days,
    ):
        df = job(spark, full_dir, warehouse, existing_table="fact_vendor_activity")

    retained = [row for row in rows if row["pickup_datetime"] >= datetime(2019, 2, 15)]
    reference_sql = load_reference_queries()["add_metric_array"]
    assert_matches_sql(
        df.drop("last_load_date"),
        reference_sql,
        write_source(tmp_path / "retained", "trips", retained),
    )


def test_restatement_upsert_rejects_table_with_unsupported_measures(
    spark, warehouse, data_dir
):
    plans.build_compact_fact(spark, data_dir, warehouse)
    with pytest.raises(ValueError, match="only trips and fares"):
        plans.upsert_day_restatements(
            spark, data_dir, warehouse, existing_table="fact_vendor_activity"
        )


def test_files_missing_from_rebuild_can_be_reprocessed(
    spark, warehouse, data_dir, tmp_path
):
    batch_dir = append_feed_file(
        tmp_path / "delivery", "trips", [make_trip(9, "2019-09-30", **LATE_DELIVERY)]
    )
    for _ in range(2):
        plans.build_compact_fact(spark, data_dir, warehouse)
        df = plans.merge_late_trips(
            spark, batch_dir, warehouse, existing_table="fact_vendor_activity"
        )
        assert counts_by_row(df)[9, date(2019, 9, 1)] == {0: 1}


def test_nightly_load_reads_raw_table_after_exactly_once_append(
    spark, warehouse, tmp_path
):
    plans.ingest_trips(
        spark, append_feed_file(tmp_path, "trips", TRIP_ROWS[:8]), warehouse
    )
    data_dir = append_feed_file(tmp_path, "trips", TRIP_ROWS[8:])
    with pytest.raises(ValueError, match="append them first"):
        plans.append_nightly_slots(spark, data_dir, warehouse)
    with stopped_at("noted", "trips"):
        plans.ingest_trips(spark, data_dir, warehouse, append=True)
    assert plans.ingest_trips(spark, data_dir, warehouse, append=True).count() == len(
        TRIP_ROWS
    )
    df = plans.append_nightly_slots(spark, "no source is needed", warehouse)
    assert_matches_sql(df, load_reference_queries()["append_nightly_slots"], data_dir)


def test_backfill_preserves_null_vendor_values_in_converted_table(
    spark, warehouse, data_dir
):
    before = counts_by_row(plans.compact_from_daily_fact(spark, data_dir, warehouse))
    df = plans.backfill_month(
        spark, data_dir, warehouse, date(2020, 4, 1), "fact_vendor_activity_converted"
    )
    assert counts_by_row(df) == before and before[None, date(2020, 4, 1)] == {28: 1}
