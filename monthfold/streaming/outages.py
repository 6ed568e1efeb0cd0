"""Streaming job that maintains a table of outages (runs of consecutive inactive days).

A new active day can only shorten, split or remove an existing outage, or create one outside the entity's lifetime
(its first to last active date). The outages and those two dates are therefore the only state required, and a
batch never needs the entity's history or data for other entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthfold.functions.dates import day_of, overlaps_months
from monthfold.functions.sql import union_by_name
from monthfold.operators.rollup import filter_attributable_events, get_distinct_months
from monthfold.operators.trends import FIRST_SILENT, LAST_SILENT, silences
from monthfold.sources.folders import set_aside
from monthfold.sources.tables import DERIVED_MONTH, Change, Table
from monthfold.spec import FactSpec
from monthfold.streaming.batches import merge_batch, start_foreach_batch

FIRST_ACTIVE = "first_active_date"
LAST_ACTIVE = "last_active_date"
LIFETIME_BUCKETS = 8


def maintain_outages(
    events: DataFrame,
    spec: FactSpec,
    table: Table,
    min_days: int = 3,
    every: str | None = None,
    replace: bool = False,
) -> StreamingQuery:
    """Incrementally update the outages in ``table``. Late events can shorten, split or remove an outage."""
    lifetimes_table = table.warehouse.table(
        f"{table.name}_lifetimes", spec.keys, partition_by="bucket"
    )

    def update_outages(days: DataFrame, spans: DataFrame, change: Change) -> None:
        if table.recover().has(change):
            return
        overlapping_outages = table.read(
            where=overlaps_months(
                DERIVED_MONTH, LAST_SILENT, get_distinct_months(days, spec.date)
            )
        )
        stored_state = (
            overlapping_outages,
            lifetimes_table.read(lifetimes_table.partitions_of(spans)),
        )
        outages, lifetimes = (
            df.join(spans, list(spec.keys), "semi") for df in stored_state
        )
        _replace_rows(
            table,
            outages,
            _recompute_outages(outages, lifetimes, days, spec, min_days),
            spec,
            change,
        )

    def process_batch(batch: DataFrame, change: Change) -> None:
        span_columns = dict.fromkeys([FIRST_ACTIVE, LAST_ACTIVE], F.col(spec.date))
        with set_aside(batch.distinct()) as days, set_aside(
            _merge_lifetimes(days.withColumns(span_columns), spec)
        ) as spans:
            if change.version == 0:
                table.replace(silences(days, spec, min_days), change)
            else:
                update_outages(days, spans, change)
            # Update the lifetimes last, because the outage update needs their pre-batch values.
            merge_batch(
                lifetimes_table,
                spans,
                lambda existing, updates: _merge_lifetimes(
                    union_by_name(existing, updates), spec
                ),
                change,
                spec.keys,
            )

    active_days = filter_attributable_events(events, spec).select(
        *spec.keys, day_of(spec.time).alias(spec.date)
    )
    return start_foreach_batch(active_days, table, process_batch, every, replace)


def _merge_lifetimes(spans: DataFrame, spec: FactSpec) -> DataFrame:
    lifetimes = spans.groupBy(*spec.keys).agg(
        F.min(FIRST_ACTIVE).alias(FIRST_ACTIVE), F.max(LAST_ACTIVE).alias(LAST_ACTIVE)
    )
    return lifetimes.withColumn(
        "bucket", F.pmod(F.xxhash64(*spec.keys), F.lit(LIFETIME_BUCKETS))
    )


def _recompute_outages(
    outages: DataFrame,
    lifetimes: DataFrame,
    days: DataFrame,
    spec: FactSpec,
    min_days: int,
) -> DataFrame:
    """Recompute ``outages`` for the new active ``days``, including any outages those days create.

    The days adjacent to an outage and the endpoints of a lifetime are also known to be active. A gap between
    these active days is an outage only if it was previously inactive: within an outage, or outside the lifetime.
    """
    day = F.col(spec.date)
    known_active_days = union_by_name(
        days,
        outages.select(
            *spec.keys, F.date_sub(FIRST_SILENT, 1).alias(spec.date), LAST_SILENT
        ),
        outages.select(*spec.keys, F.date_add(LAST_SILENT, 1).alias(spec.date)),
        lifetimes.withColumn(spec.date, F.explode(F.array(FIRST_ACTIVE, LAST_ACTIVE))),
    )
    entity_window = Window.partitionBy(*spec.keys)
    prior_days_window = entity_window.orderBy(F.unix_date(day)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    in_outage = F.max(LAST_SILENT).over(prior_days_window) >= F.date_sub(day, 1)
    in_lifetime = (day > F.min(FIRST_ACTIVE).over(entity_window)) & (
        day <= F.max(LAST_ACTIVE).over(entity_window)
    )
    flagged_days = known_active_days.withColumn(
        "_after_silence", in_outage | ~in_lifetime.eqNullSafe(True)
    )
    return silences(flagged_days, spec, min_days, only_before=F.col("_after_silence"))


def _replace_rows(
    table: Table,
    old_rows: DataFrame,
    new_rows: DataFrame,
    spec: FactSpec,
    change: Change,
) -> None:
    """Replace ``old_rows`` with ``new_rows`` in ``table``, rewriting only the month partitions that changed."""
    columns = old_rows.columns

    def apply_diff(existing: DataFrame, diff: DataFrame) -> DataFrame:
        return union_by_name(
            existing.join(diff.filter("_step < 0"), columns, "anti"),
            diff.filter("_step > 0").drop("_step"),
        )

    signed_rows = union_by_name(
        old_rows.withColumn("_step", F.lit(-1)), new_rows.withColumn("_step", F.lit(1))
    )
    changed_rows = (
        signed_rows.groupBy(columns)
        .agg(F.sum("_step").alias("_step"))
        .filter("_step != 0")
    )
    table.merge(changed_rows, apply_diff, change, keys=spec.keys)
