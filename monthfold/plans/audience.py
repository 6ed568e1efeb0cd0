"""Visitor activity and retention reports per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthfold.operators.audience import cohort_retention, rolling_active_members
from monthfold.operators.estimates import compact_sketches, daily_sketches
from monthfold.operators.layouts import compact_masks
from monthfold.presets import SITE_HITS, SITE_VISITOR_HITS
from monthfold.sources.files import read_source
from monthfold.sources.tables import Warehouse


def _build_visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact activity table: one bitmask of active days per site, visitor and month."""
    return compact_masks(read_source(spark, data_dir, "web_hits"), SITE_VISITOR_HITS)


def site_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct visitor counts per site for each day and its trailing 7-day and 28-day windows."""
    return rolling_active_members(
        _build_visitor_activity(spark, data_dir), SITE_VISITOR_HITS
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention per site: how many new visitors return N days after their first visit."""
    return cohort_retention(_build_visitor_activity(spark, data_dir), SITE_VISITOR_HITS)


def approx_site_visitors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily and monthly distinct visitors per site from daily sketches written to ``site_visitor_sketches``."""
    table = (warehouse or Warehouse(spark)).table(
        "site_visitor_sketches", SITE_HITS.keys, by_month_of=SITE_HITS.date
    )
    table.replace(
        daily_sketches(
            read_source(spark, data_dir, "web_hits"), SITE_HITS, "visitor_id"
        )
    )
    return compact_sketches(table.read(), SITE_HITS, "visitors")
