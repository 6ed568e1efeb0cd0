"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from monthfold import Warehouse, plans
from monthfold.plans.sql import load_reference_queries
from monthfold.streaming import outages, sessions
from tests.compare import assert_matches_sql
from tests.rows import append_feed_file, make_trip

RECEIVED_AT = datetime(2020, 5, 1)


def shuffled_feed(feed: str) -> list:
    """Return shuffled events around a month boundary, including nulls, far-future timestamps and duplicates."""
    rng, rows = random.Random(11), []
    for event_id in range(150):
        step = timedelta(minutes=10) if feed == "web_hits" else timedelta(days=1)
        base_time = datetime(2020, 3, 1) + step * rng.randrange(-28, 28)
        event_time = rng.choices([base_time, None, datetime(2084, 1, 1)], [30, 1, 1])[0]
        entity_id = rng.choice([None, 1, 2, 3, 4, 5])
        amount = rng.choice([None, 0.25, -3.0])
        rows.append(
            {
                "trips": make_trip(
                    entity_id, event_time and event_time.isoformat(), amount
                ),
                "device_readings": (
                    event_id,
                    entity_id,
                    event_time,
                    amount,
                    None,
                    None,
                    RECEIVED_AT,
                ),
                "web_hits": (
                    event_id,
                    "a.example",
                    entity_id,
                    event_time,
                    None,
                    None,
                    RECEIVED_AT,
                ),
            }[feed]
        )
    rows += rng.choices(rows, k=50)
    rng.shuffle(rows)
    return rows


def test_each_trip_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    rows = shuffled_feed("trips")
    plans.stream_ingest_trips(
        spark, append_feed_file(tmp_path, "trips", rows[:90]), warehouse
    ).collect()
    append_feed_file(tmp_path, "trips", rows[90:])
    data_dir = append_feed_file(tmp_path, "trips", [make_trip(1, "2009-01-01")])
    restarted_warehouse = Warehouse(
        spark, warehouse.location, database="restarted_ingest"
    )
    for target_warehouse in (warehouse, restarted_warehouse):
        totals_df = plans.stream_ingest_trips(
            spark, data_dir, target_warehouse, files_per_batch=1
        )
        assert_matches_sql(
            totals_df, load_reference_queries()["stream_ingest_trips"], data_dir
        )


def test_late_hit_merges_sessions_across_months(spark, warehouse, tmp_path):
    def make_hit(hit_id: int, event_time: datetime) -> tuple:
        return hit_id, "a.example", 1, event_time, None, None, RECEIVED_AT

    start = datetime(2020, 1, 31, 23, 45)
    gap = timedelta(minutes=30)
    session_hits = [make_hit(step, start + step * gap) for step in range(29 * 48 + 1)]
    last_hit = make_hit(5000, datetime(2020, 3, 1, 0, 45))
    assert (
        plans.stream_web_sessions(
            spark,
            append_feed_file(tmp_path, "web_hits", [*session_hits, last_hit]),
            warehouse,
        ).count()
        == 2
    )

    late_hit = make_hit(5001, datetime(2020, 3, 1, 0, 15))
    (session,) = plans.stream_web_sessions(
        spark, append_feed_file(tmp_path, "web_hits", [late_hit, last_hit]), warehouse
    ).collect()
    assert session[2:] == (start, last_hit[3], date(2020, 1, 31), len(session_hits) + 2)


def test_late_readings_split_and_retract_outages(spark, warehouse, tmp_path):
    def ingest_and_get_outages(*days: str | None) -> list:
        rows = [
            (0, 1, day and datetime.fromisoformat(day), None, None, None, RECEIVED_AT)
            for day in days
        ]
        outages_df = plans.stream_device_outages(
            spark, append_feed_file(tmp_path, "device_readings", rows), warehouse
        )
        return sorted(
            (str(row.first_silent_date), row.silent_days)
            for row in outages_df.collect()
        )

    assert ingest_and_get_outages("2020-01-27", "2020-02-05") == [("2020-01-28", 8)]
    assert ingest_and_get_outages("2020-02-01") == [
        ("2020-01-28", 4),
        ("2020-02-02", 3),
    ]
    assert ingest_and_get_outages("2020-01-30", "2020-02-03") == []


def test_outages_match_reference_after_every_batch(spark, warehouse, tmp_path):
    rng = random.Random(12)
    for first_day, num_days in [
        (40, 20),
        (70, 10),
        (0, 25),
        (20, 70),
        (31, 2),
        (150, 5),
    ]:
        timestamps = (
            datetime(2020, 1, 1) + timedelta(days=first_day + rng.randrange(num_days))
            for _ in range(300)
        )
        data_dir = append_feed_file(
            tmp_path,
            "device_readings",
            [(0, rng.randrange(120), ts) for ts in timestamps],
        )
        outages_df = plans.stream_device_outages(spark, data_dir, warehouse)
        assert_matches_sql(
            outages_df, load_reference_queries()["stream_device_outages"], data_dir
        )


def test_stream_fails_if_target_table_was_rebuilt(spark, warehouse, tmp_path):
    plans.stream_daily_fact(
        spark,
        append_feed_file(tmp_path, "trips", [make_trip(1, "2020-01-01")]),
        warehouse,
    )
    data_dir = append_feed_file(tmp_path, "trips", [make_trip(1, "2020-01-02")])
    plans.build_daily_fact(spark, data_dir, warehouse)
    with pytest.raises(StreamingQueryException, match="count events twice"):
        plans.stream_daily_fact(spark, data_dir, warehouse)


def test_new_stream_requires_replace_flag_to_overwrite_table(
    spark, warehouse, tmp_path
):
    plans.build_compact_fact(
        spark,
        append_feed_file(tmp_path / "history", "trips", [make_trip(1, "2019-01-01")]),
        warehouse,
    )
    data_dir = append_feed_file(
        tmp_path / "feed", "trips", [make_trip(2, "2020-01-01")]
    )
    with pytest.raises(RuntimeError, match="not written by this stream"):
        plans.stream_compact_fact(spark, data_dir, warehouse)
    assert [
        row.vendor_id
        for row in spark.table(warehouse.name_of("fact_vendor_activity")).collect()
    ] == [1]
    replaced_df = plans.stream_compact_fact(spark, data_dir, warehouse, replace=True)
    assert [row.vendor_id for row in replaced_df.collect()] == [2]


def test_stream_updates_added_metric_array(spark, warehouse, tmp_path):
    def append_trips(*vendors: int) -> str:
        return append_feed_file(
            tmp_path,
            "trips",
            [
                make_trip(vendor, "2020-01-05", improvement_surcharge=0.25)
                for vendor in vendors
            ],
        )

    plans.stream_compact_fact(spark, append_trips(1, 2), warehouse)
    with pytest.raises(Exception, match="out of step"):
        plans.add_metric_array(spark, append_trips(1), warehouse)
    for job in (plans.stream_compact_fact, plans.add_metric_array):
        job(spark, str(tmp_path), warehouse)
    compact_df = plans.stream_compact_fact(spark, append_trips(2, 3), warehouse)
    assert_matches_sql(
        compact_df, load_reference_queries()["add_metric_array"], tmp_path
    )
    with pytest.raises(ValueError, match="a stream feeds"):
        plans.merge_late_trips(
            spark, str(tmp_path), warehouse, existing_table="fact_vendor_activity"
        )


@pytest.mark.parametrize(
    ("name", "feed", "module", "windowed"),
    [
        ("stream_web_sessions", "web_hits", sessions, "merge_spans"),
        ("stream_device_outages", "device_readings", outages, "silences"),
    ],
)
def test_micro_batch_windows_exclude_unrelated_history(
    spark, tmp_path, monkeypatch, name, feed, module, windowed
):
    def make_event(entity_id: int, day: int) -> tuple:
        return (
            entity_id * 100 + day,
            *(["a.example"] if feed == "web_hits" else []),
            entity_id,
            datetime(2020, 1, day),
        )

    def record_row_count(df, *args, **kwargs):
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    original = getattr(module, windowed)
    row_counts = []
    monkeypatch.setattr(module, windowed, record_row_count)
    for num_entities in (5, 50):
        data_dir = tmp_path / str(num_entities)
        warehouse = Warehouse(spark, str(data_dir / "warehouse"))
        for rows in (
            [make_event(i, day) for i in range(num_entities) for day in (1, 10, 20)],
            [make_event(1, 5)],
        ):
            result_df = getattr(plans, name)(
                spark, append_feed_file(data_dir, feed, rows), warehouse
            )
        assert_matches_sql(result_df, load_reference_queries()[name], data_dir)
    assert row_counts[1] == row_counts[3] < 10
