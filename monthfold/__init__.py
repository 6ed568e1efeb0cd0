"""Compact time-series fact tables for Spark: one row of day arrays per entity and month."""

from monthfold.operators.audit import reconcile
from monthfold.operators.expand import expand
from monthfold.operators.pack import compact_daily, compact_monthly
from monthfold.operators.rebuild import FactTables, rebuild
from monthfold.operators.rollup import daily_rollup
from monthfold.sources.tables import Change, Table, Warehouse
from monthfold.spec import FactSpec, Metric

__all__ = [
    "Change",
    "FactSpec",
    "FactTables",
    "Metric",
    "Table",
    "Warehouse",
    "compact_daily",
    "compact_monthly",
    "daily_rollup",
    "expand",
    "rebuild",
    "reconcile",
]
