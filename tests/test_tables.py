"""Tests for stored tables: overwrites, merges, reopening and recovery from interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from monthfold import Change, Warehouse, plans
from monthfold.sources import tables
from monthfold.sources.folders import checkpoint_root, materialize
from tests.costs import costs
from tests.rows import create_df, make_trip, write_source
from tests.stops import FAILURE_POINTS, stopped_at

SCHEMA = "vendor_id bigint, activity_month date, trips bigint"
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)
ROWS = {(1, JANUARY, 1), (1, FEBRUARY, 2), (None, None, 3)}


def add_trips(stored, new):
    return (
        stored.union(new)
        .groupBy("vendor_id", "activity_month")
        .agg(F.sum("trips").alias("trips"))
    )


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("totals", ["vendor_id"]).replace(
        create_df(spark, SCHEMA, ROWS)
    )


def test_reload_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, warehouse, tmp_path
):
    first_dir = write_source(
        tmp_path / "first",
        "trips",
        [make_trip(1, "2009-01-01"), make_trip(1, "2019-01-01"), make_trip(1, None)],
    )
    second_dir = write_source(
        tmp_path / "second", "trips", [make_trip(2, "2019-05-05")]
    )
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        plans.ingest_trips(spark, first_dir, warehouse)
        plans.ingest_trips(spark, second_dir, warehouse)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.sql(
        f"SELECT vendor_id, year FROM {warehouse.name_of('trips')}"
    ).collect() == [(2, 2019)]
    assert [
        path.name for path in (tmp_path / "warehouse" / "trips").glob("year=*")
    ] == ["year=2019"]


@pytest.mark.parametrize(
    ("job", "name"),
    [(plans.ingest_trips, "trips"), (plans.build_compact_fact, "fact_vendor_activity")],
)
def test_failed_load_leaves_existing_table_readable(
    spark, warehouse, tmp_path, job, name
):
    rows_before = job(
        spark,
        write_source(tmp_path / "first", "trips", [make_trip(1, "2019-01-01")]),
        warehouse,
    ).collect()
    source_path = tmp_path / "second" / "trips.parquet"
    create_df(spark, "trips", [make_trip(2, "2019-01-01")]).write.parquet(
        str(source_path)
    )
    # Add a deliberately truncated Parquet file to make the load fail.
    (source_path / "z.parquet").write_bytes(b"PAR1 cut short")
    with pytest.raises(Exception, match="z.parquet"):
        job(spark, str(source_path.parent), warehouse)
    assert (
        spark.table(warehouse.name_of(name)).select(rows_before[0].__fields__).collect()
        == rows_before
    )


def test_write_failure_during_replace_leaves_table_unchanged(table, tmp_path):
    failing_df = table.read().withColumn(
        "trips", F.expr("if(trips = 2, raise_error('failed on purpose'), 0L)")
    )
    with pytest.raises(Exception, match="failed on purpose"):
        table.replace(failing_df, gather=False)
    assert set(table.read().collect()) == ROWS
    assert not list(tmp_path.glob("warehouse/_staging/*"))


def test_interrupted_replace_recovers_with_new_schema(spark, table):
    with stopped_at("emptied", "totals"):
        table.replace(
            create_df(
                spark,
                "vendor_id string, activity_month date",
                [("x", MARCH), ("y", None)],
            )
        )
    assert set(table.recover().read().collect()) == {("x", MARCH), ("y", None)}


def test_small_merge_shuffles_only_affected_rows_and_writes_partition_once(
    spark, warehouse
):
    stored = spark.range(5000).selectExpr(
        "id AS vendor_id", f"DATE '{JANUARY}' AS activity_month", "1L AS trips"
    )
    table = warehouse.table("totals").replace(stored)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    updates_df = create_df(
        spark, SCHEMA, [(1, JANUARY, 10), (None, JANUARY, 5)]
    ).mapInArrow(count_rows, SCHEMA)
    with costs(spark) as metrics:
        table.merge(updates_df, add_trips, keys=["vendor_id", "activity_month"])
    assert (
        rows_evaluated.value == 2
        and metrics["shuffleWriteRecords"] < 20
        and metrics["outputRecords"] == 5001 + 2
    )
    assert table.read().agg(F.count("*"), F.sum("trips")).first() == (5001, 5015)


@pytest.mark.parametrize(
    "broadcast_keys", [100, 0], ids=["narrow", "too large to broadcast"]
)
def test_repeated_merges_keep_file_count_bounded(
    spark, table, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(tables, "SPARE_FILES", 1)
    for vendor_id in (None, 2, 3, None):
        table.merge(
            create_df(spark, SCHEMA, [(vendor_id, None, 1)]),
            add_trips,
            keys=["vendor_id", "activity_month"],
        )
        assert len(list(tmp_path.glob("warehouse/totals/*DEFAULT*/*.parquet"))) <= 2
    assert set(table.read([None]).collect()) == {
        (None, None, 5),
        (2, None, 1),
        (3, None, 1),
    }


def test_ingest_preserves_extra_source_columns(spark, tmp_path):
    create_df(spark, "trips", [make_trip(1, "2019-01-01")]).withColumn(
        "odd name.1", F.lit(7)
    ).write.parquet(str(tmp_path / "trips.parquet"))
    assert plans.ingest_trips(spark, str(tmp_path)).first()[-2:] == (7, 2019)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_new_catalog_can_read_and_merge_existing_tables(spark, tmp_path, table_format):
    location = str(tmp_path / "the team's tables")
    Warehouse(spark, location, table_format).table("totals").replace(
        create_df(spark, SCHEMA, ROWS)
    )
    reopened = Warehouse(
        spark, location, table_format, database=f"reopened_{table_format}"
    ).table("totals")
    assert set(reopened.read().collect()) == ROWS
    reopened.merge(
        create_df(spark, SCHEMA, [(None, None, 10), (2, MARCH, 5)]), add_trips
    )
    assert set(reopened.read().collect()) == {
        (1, JANUARY, 1),
        (1, FEBRUARY, 2),
        (None, None, 13),
        (2, MARCH, 5),
    }


@pytest.mark.parametrize("can_rename_over", [True, False])
def test_warehouse_supports_non_default_hadoop_file_system(
    spark, tmp_path, can_rename_over
):
    session = spark.newSession()
    mount = f"store{int(can_rename_over)}"
    session.conf.set(f"fs.viewfs.mounttable.{mount}.link./shared", tmp_path.as_uri())
    if not can_rename_over:
        session.conf.set("fs.AbstractFileSystem.viewfs.impl", "")
    table = Warehouse(session, f"viewfs://{mount}/shared/tables").table("totals")
    for _ in range(2):
        table.merge(create_df(session, SCHEMA, [(2, MARCH, 5)]), add_trips)
    assert table.read().collect() == [(2, MARCH, 10)]


def test_writers_with_separate_catalogs_can_merge_sequentially(spark, table):
    other_writer = Warehouse(
        spark, table.warehouse.location, database="other_writer"
    ).table("totals")
    for writer in (table, other_writer, table):
        writer.read().count()
    for writer in (other_writer, table, other_writer):
        writer.merge(create_df(spark, SCHEMA, [(2, MARCH, 5)]), add_trips)
    assert set(table.read().collect()) == ROWS | {(2, MARCH, 15)}


def test_merge_does_not_rewrite_unaffected_partitions(spark, table, tmp_path):
    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("warehouse/totals/*=2020-01-01/*.parquet")
        }

    mtimes_before = get_january_mtimes()
    table.merge(create_df(spark, SCHEMA, [(1, FEBRUARY, 10)]), add_trips)
    assert mtimes_before and get_january_mtimes() == mtimes_before
    assert not list(tmp_path.glob("warehouse/_staging/*"))


def test_rewrite_can_empty_partitions(table, tmp_path):
    table.rewrite(["2020-01-01", None], lambda stored: stored.filter("trips < 0"))
    assert table.read().collect() == [(1, FEBRUARY, 2)]
    assert table.spark.read.parquet(table.path).count() == 1


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_interrupted_merge_is_applied_exactly_once(spark, table, step):
    updates_df = create_df(spark, SCHEMA, [(1, JANUARY, 10), (2, MARCH, 5)])
    with stopped_at(step, "totals"):
        table.merge(updates_df, add_trips, Change("monday"))

    if step != "staged":
        with pytest.raises(RuntimeError, match="middle of a change"):
            table.read()

    reopened = Warehouse(
        spark, table.warehouse.location, database=f"after_{FAILURE_POINTS.index(step)}"
    ).table("totals")
    for _ in range(2):
        reopened.merge(updates_df, add_trips, Change("monday"))
        assert set(reopened.read().collect()) == {
            (1, JANUARY, 11),
            (1, FEBRUARY, 2),
            (None, None, 3),
            (2, MARCH, 5),
        }


@pytest.mark.parametrize("left_behind", [None, "", '{"sche'])
def test_interrupted_manifest_update_loses_no_data(spark, table, tmp_path, left_behind):
    manifest = tmp_path / "warehouse" / "totals" / "_manifest.json"
    manifest.rename(manifest.with_suffix(".json.next"))
    if left_behind is not None:
        manifest.write_text(left_behind)
    table.merge(create_df(spark, SCHEMA, [(2, MARCH, 5)]), add_trips)
    assert set(table.read().collect()) == ROWS | {(2, MARCH, 5)}


def test_exists_raises_on_corrupt_manifest(table, tmp_path):
    (tmp_path / "warehouse" / "totals" / "_manifest.json").write_text("")
    with pytest.raises(OSError, match="damaged"):
        table.exists()


def test_rewrite_rejects_dropped_columns_and_rows_outside_target_partitions(
    spark, table
):
    with pytest.raises(ValueError, match="drop or retype"):
        table.rewrite(["2020-01-01"], lambda stored: stored.drop("trips"))
    with pytest.raises(ValueError, match="outside"):
        table.rewrite(
            ["2020-01-01"], lambda _: create_df(spark, SCHEMA, [(9, FEBRUARY, 9)])
        )
    assert set(table.read().collect()) == ROWS


def test_empty_table_preserves_columns(spark, warehouse):
    warehouse.table("totals").replace(create_df(spark, SCHEMA, []))
    reopened_df = (
        Warehouse(spark, warehouse.location, database="reopened_empty")
        .table("totals")
        .read()
    )
    assert (reopened_df.columns, reopened_df.count()) == (
        ["vendor_id", "activity_month", "trips"],
        0,
    )


def test_read_raises_on_missing_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("totals").read()


def test_read_raises_on_format_mismatch(spark, table):
    with pytest.raises(
        ValueError, match="holds parquet partitioned by activity_month, not orc"
    ):
        Warehouse(spark, table.warehouse.location, "orc").table("totals").read()


def test_table_name_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError, match="plain word"):
        warehouse.table("../elsewhere")


def test_scratch_database_can_be_dropped_with_its_tables(spark):
    scratch_warehouse = Warehouse(spark)
    scratch_warehouse.table("totals").replace(create_df(spark, SCHEMA, ROWS))
    scratch_warehouse._drop_scratch_database()
    assert not spark.catalog.databaseExists(scratch_warehouse.database)


def test_materialize_writes_under_checkpoint_dir(spark):
    file_uri, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(urlparse(file_uri).path).is_relative_to(
        urlparse(checkpoint_root(spark)).path
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)
