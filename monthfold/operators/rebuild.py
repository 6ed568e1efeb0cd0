"""Full load of the raw, daily and compact tables, with reconciliation between them."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators import audit
from monthfold.operators.lookup import filter_days
from monthfold.operators.pack import compact_daily
from monthfold.operators.rollup import add_year, daily_rollup
from monthfold.sources.deliveries import IngestedFileLog
from monthfold.sources.files import scan_table
from monthfold.sources.folders import path_exists
from monthfold.sources.tables import DERIVED_DAY, Change, Table, Warehouse
from monthfold.spec import YEAR, FactSpec

Period = tuple[date, date]


class FactTables(NamedTuple):
    """Tables holding the same events at three grains: raw, daily and monthly."""

    raw: Table
    daily: Table
    compact: Table

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        spec: FactSpec,
        raw: str | None = None,
        daily: str | None = None,
        compact: str | None = None,
    ) -> FactTables:
        """By default, for trips per vendor: ``trips``, ``fact_vendor_daily_activity`` and ``fact_vendor_activity``."""
        raw_sort_keys = [DERIVED_DAY, *spec.keys]
        return cls(
            warehouse.table(
                raw or spec.count.label,
                raw_sort_keys,
                partition_by=YEAR,
                with_day_of=spec.time,
            ),
            warehouse.table(
                daily or f"fact_{spec.entity}_daily_activity",
                spec.keys,
                by_month_of=spec.date,
            ),
            warehouse.table(compact or f"fact_{spec.entity}_activity", spec.keys),
        )


def read_raw(
    warehouse: Warehouse, spec: FactSpec, table_name: str, period: Period | None = None
) -> DataFrame:
    """Read raw events from a batch- or stream-loaded warehouse table, falling back to the catalog.

    ``period`` is an inclusive date range that prunes year partitions and, for batch-loaded tables, row groups.
    """
    table = (
        FactTables.of(warehouse, spec, table_name).raw
        if table_name.isidentifier()
        else None
    )
    if table and table.exists():
        events = table.read(
            where=F.col(DERIVED_DAY).between(*period) if period else None
        )
    elif table and path_exists(warehouse.spark, f"{table.path}/_spark_metadata"):
        events = warehouse.spark.read.format(warehouse.table_format).load(table.path)
    else:
        events = scan_table(warehouse.spark, table_name)
    return filter_days(events, spec, *period) if period else events


def ingest(
    table: Table, events: DataFrame, spec: FactSpec, *changes: Change | None
) -> Table:
    """Overwrite a raw table with the events plus a year column, without a shuffle."""
    return table.replace(add_year(events, spec), *changes, gather=False)


def rebuild(
    warehouse: Warehouse,
    events: DataFrame,
    spec: FactSpec,
    run_id: str | None = None,
    fingerprints: DataFrame | None = None,
) -> FactTables:
    """Overwrite all three tables, deriving each from the previous one so that events are aggregated only once.

    Tables already completed under the same ``run_id`` are skipped. If source file ``fingerprints`` are given,
    the raw and compact tables record them so that those files are not ingested again.
    """
    change = Change(f"load {run_id}") if run_id else None
    raw, daily, compact = tables = FactTables.of(warehouse, spec)
    if is_stale := not raw.recover().has(change):
        ingest(raw, events, spec, change, IngestedFileLog(raw).change_to(fingerprints))
    if is_stale := is_stale or not daily.recover().has(change):
        daily.replace(daily_rollup(raw.read(), spec), change)
    if is_stale or not compact.recover().has(change):
        compact.replace(
            compact_daily(daily.read(), spec),
            change,
            IngestedFileLog(compact).change_to(IngestedFileLog(raw).known()),
        )
    return tables


def verify(tables: FactTables, spec: FactSpec, report: DataFrame | None = None) -> None:
    """Raise if the stored tables disagree on any metric for any day.

    Pass an existing reconciliation ``report`` to avoid reading the tables again.
    """
    if report is None:
        raw, daily, compact = (table.read() for table in tables)
        report = audit.reconcile(compact, daily, raw, spec)
    if (
        mismatches := audit.filter_unexpected_mismatches(report, spec)
        .orderBy(*spec.keys, spec.date)
        .head(5)
    ):
        raise RuntimeError(f"the tables disagree, for example on {mismatches}")


def verified_totals(tables: FactTables, spec: FactSpec) -> DataFrame:
    """Run :func:`verify`, then return the tables' monthly control totals."""
    verify(tables, spec)
    return audit.control_totals(
        tables.compact.read(), tables.daily.read(), tables.raw.read(), spec
    )
