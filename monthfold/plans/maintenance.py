"""Jobs that update a compact table in place.

Each job creates its target table if it does not exist and is safe to rerun.
Jobs that accept ``existing_table`` update that compact vendor table instead, inferring its metrics from its schema.
Jobs that accept ``raw_table`` read trips from that table. It defaults to the warehouse's ``trips`` table, falling
back to ``source_trips`` (the source files) if that does not exist.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.dates import day_of, month_bounds
from monthfold.functions.sql import all_not_null
from monthfold.operators import maintain, repair, revise, trip_rules
from monthfold.operators.pack import compact_monthly
from monthfold.operators.rebuild import FactTables, read_raw
from monthfold.plans.inputs import (
    default_raw_table,
    read_raw_trips,
    stored_compact,
    get_or_build_fact_tables,
)
from monthfold.plans.load import SOURCE_TRIPS, fingerprint_columns
from monthfold.presets import SURCHARGE_METRIC, TRIP_FARES, TRIPS
from monthfold.sources.deliveries import IngestedFileLog
from monthfold.sources.files import read_source
from monthfold.sources.folders import set_aside
from monthfold.sources.tables import Change, Table, Warehouse
from monthfold.spec import FactSpec
from monthfold.streaming.batches import is_streamed


def _build_compact_fares(trips: DataFrame) -> DataFrame:
    return compact_monthly(trips, TRIP_FARES, "drop")


def _infer_spec(table: Table) -> FactSpec:
    return TRIPS.plus(SURCHARGE_METRIC).within(table.recover().schema().names)


def _resolve_target_table(
    warehouse: Warehouse,
    existing_table: str | None,
    default_table: str,
    build_initial_rows: Callable[[], DataFrame],
) -> tuple[Table, FactSpec]:
    """Return the target table and its spec, falling back to ``default_table`` and initializing that if missing."""
    table = warehouse.table(existing_table or default_table, TRIPS.keys)
    if not (existing_table or table.exists()):
        table.replace(build_initial_rows())
    return table, _infer_spec(table)


def append_nightly_slots(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_date: date = date(2020, 3, 31),
    days: int = 3,
    existing_table: str | None = None,
    raw_table: str | None = None,
) -> DataFrame:
    """Load completed days one at a time into ``fact_vendor_fares_nightly``, starting at ``load_date``.

    A new table is initialized with all trips picked up before that date.
    """

    def build_initial_rows() -> DataFrame:
        compact = _build_compact_fares(
            read_raw_trips(spark, data_dir, warehouse, raw_table).filter(
                day_of(TRIPS.time) < load_date
            )
        )
        return compact.withColumn(revise.LAST_LOAD_COLUMN, F.lit(None).cast("date"))

    warehouse = warehouse or Warehouse(spark)
    table, spec = _resolve_target_table(
        warehouse, existing_table, "fact_vendor_fares_nightly", build_initial_rows
    )
    batch = read_raw_trips(
        spark,
        data_dir,
        warehouse,
        raw_table,
        (load_date, load_date + timedelta(days=days - 1)),
    )
    with set_aside(batch.select(spec.sources)) as trips:
        if (
            not raw_table
            and default_raw_table(warehouse) != SOURCE_TRIPS
            and trips.isEmpty()
        ):
            raise ValueError(
                "the warehouse has no raw trips for these days; append them first, or name a raw table"
            )
        for offset in range(days):
            maintain.load_day(table, trips, spec, load_date + timedelta(days=offset))
    return table.read()


def merge_late_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    existing_table: str | None = None,
) -> DataFrame:
    """Add a delivery's late trips to their slots in ``fact_vendor_activity_merged``, exactly once.

    A new table starts with the trips that came on time. Files are recognised by their content, under whatever
    path: those that the table was built from or has merged before are skipped, and all others are merged.
    """
    trips = read_source(spark, data_dir, "trips")

    def build_initial_rows() -> DataFrame:
        compact = compact_monthly(trips.filter(~trip_rules.is_late()), TRIPS, "drop")
        return maintain.track_lateness(compact, TRIPS, late=False)

    def merge_batch(new_trips: DataFrame, change: Change) -> None:
        maintain.merge_late_events(
            table, new_trips.filter(trip_rules.is_late()), spec, change
        )

    warehouse = warehouse or Warehouse(spark)
    table, spec = _resolve_target_table(
        warehouse, existing_table, "fact_vendor_activity_merged", build_initial_rows
    )
    if is_streamed(table):
        raise ValueError(
            f"a stream feeds {table.name} and counts late trips itself; put the files in its folder"
        )
    return (
        IngestedFileLog(table)
        .take_in(trips, fingerprint_columns(trips), merge_batch)
        .read()
    )


def upsert_day_restatements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    existing_table: str | None = None,
) -> DataFrame:
    """Upsert the latest restatement for each vendor and day into ``fact_vendor_fares_restated``.

    A new table is initialized with all trips. Invalid restatements go to ``quarantined_restatements``.
    """

    def build_initial_rows() -> DataFrame:
        return _build_compact_fares(
            read_raw_trips(spark, data_dir, warehouse, None)
        ).withColumn(revise.RESTATED_DAYS_COLUMN, F.lit(0))

    warehouse = warehouse or Warehouse(spark)
    table, spec = _resolve_target_table(
        warehouse, existing_table, "fact_vendor_fares_restated", build_initial_rows
    )
    if spec != TRIP_FARES:
        raise ValueError(
            f"corrections state only trips and fares, but {table.name} holds {spec.arrays}"
        )

    restatements = read_source(spark, data_dir, "day_restatements")
    quarantine = warehouse.table("quarantined_restatements", by_month_of="issued_at")
    quarantine.merge(
        trip_rules.invalid_restatements(restatements).distinct(),
        lambda existing, new: existing.union(new).distinct(),
    )
    log = warehouse.table(
        f"{table.name}_corrections", TRIPS.keys, by_month_of=TRIPS.date
    )
    corrections = trip_rules.restated_days(restatements)
    return maintain.apply_restatements(
        table, log, corrections, spec, ["issued_at", "restatement_id"]
    ).read()


def backfill_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    month: date = date(2019, 9, 1),
    existing_table: str | None = None,
    raw_table: str | None = None,
) -> DataFrame:
    """Recompute one month of ``fact_vendor_fares_backfilled`` from all its trips, leaving other months unchanged.

    A new table is initialized with the on-time trips.
    """

    def build_initial_rows() -> DataFrame:
        return _build_compact_fares(
            read_raw_trips(spark, data_dir, warehouse, raw_table).filter(
                ~trip_rules.is_late()
            )
        )

    warehouse = warehouse or Warehouse(spark)
    table, spec = _resolve_target_table(
        warehouse, existing_table, "fact_vendor_fares_backfilled", build_initial_rows
    )
    trips = read_raw_trips(spark, data_dir, warehouse, raw_table, month_bounds(month))
    return maintain.backfill_month(table, trips, spec, month).read()


def expire_old_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keep_from: date = date(2019, 2, 15),
    existing_table: str | None = None,
) -> DataFrame:
    """Remove all days before the retention cutoff from ``fact_vendor_fares_retained``.

    A new table is initialized with all trips.
    """

    def build_initial_rows() -> DataFrame:
        return _build_compact_fares(read_raw_trips(spark, data_dir, warehouse, None))

    warehouse = warehouse or Warehouse(spark)
    table, spec = _resolve_target_table(
        warehouse, existing_table, "fact_vendor_fares_retained", build_initial_rows
    )
    return maintain.expire_before(table, spec, keep_from).read()


def add_metric_array(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    raw_table: str | None = None,
) -> DataFrame:
    """Extend ``fact_vendor_activity`` by an array of daily surcharges, filled for all history.

    A stream that feeds the table must have caught up first, and keeps the new array current afterwards.
    """
    table = stored_compact(spark, data_dir, warehouse, raw_table)
    trips = read_raw_trips(spark, data_dir, warehouse, raw_table)
    return maintain.add_metric(
        table, trips, TRIPS, SURCHARGE_METRIC, same_counts=is_streamed(table)
    ).read()


def repair_stale_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    raw_table: str = "trips",
    daily_table: str = "fact_vendor_daily_activity",
    compact_table: str = "fact_vendor_activity",
) -> DataFrame:
    """Rebuild only the vendor-months where the fact tables no longer match the raw table.

    No source files or change log are required, and the raw table may be populated by a stream.
    Returns each non-null vendor-month with the repair action taken and its current counts and fares.
    """
    warehouse = (
        warehouse or get_or_build_fact_tables(spark, data_dir, None).raw.warehouse
    )
    _, daily, compact = FactTables.of(
        warehouse, TRIPS, daily=daily_table, compact=compact_table
    )
    repairs = repair.repair_facts(
        read_raw(warehouse, TRIPS, raw_table), daily, compact, _infer_spec(compact)
    )
    stored, repaired = (
        df.filter(all_not_null(*TRIPS.row_keys)) for df in (compact.read(), repairs)
    )
    report = stored.join(repaired.filter("in_compact"), TRIPS.row_keys, "full").fillna(
        "unchanged", [repair.ACTION_COLUMN]
    )
    return report.select(*TRIPS.row_keys, repair.ACTION_COLUMN, *TRIP_FARES.arrays)


def diff_compact_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = date(2020, 1, 1),
    keep_from: date = date(2019, 2, 15),
) -> DataFrame:
    """Return the change feed between two table versions, for syncing a downstream copy.

    The old version contains trips delivered before ``as_of``. The new version contains all delivered trips,
    excluding days before ``keep_from``.
    """
    warehouse = warehouse or Warehouse(spark)
    trips = read_source(spark, data_dir, "trips")
    old_table = warehouse.table("fact_vendor_fares_old_version", TRIPS.keys)
    new_table = warehouse.table("fact_vendor_fares_new_version", TRIPS.keys)
    old_table.replace(
        _build_compact_fares(trips.filter(F.col(trip_rules.DELIVERY_DATE) < as_of))
    )
    new_table.replace(
        _build_compact_fares(trips.filter(day_of(TRIPS.time) >= keep_from))
    )
    return revise.diff_compact(old_table.read(), new_table.read(), TRIP_FARES)
