"""Incremental maintenance of stored compact tables.

Each operation rewrites only the affected month partitions and is safe to retry after an interruption. The spec
must include every array in the table. Events with a null key or timestamp follow the null policy the table was
packed with. Different operations take effect in the order they run: for example, a backfill overwrites its
month's restatements until that month is restated again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_total
from monthfold.functions.dates import month_bounds
from monthfold.operators import revise
from monthfold.operators.lookup import filter_days
from monthfold.operators.pack import compact_monthly, get_null_policy
from monthfold.sources.tables import Change, Table, month_partition
from monthfold.spec import MONTH, FactSpec, Metric


def load_day(table: Table, raw: DataFrame, spec: FactSpec, day: date) -> Table:
    """Upsert a completed day's slot from that day's raw events."""
    nulls = get_null_policy(table.schema())
    incoming = compact_monthly(filter_days(raw, spec, day, day), spec, nulls)
    return table.rewrite(
        month_partition(day),
        lambda stored: revise.upsert_day(stored, incoming, spec, day, nulls),
    )


def backfill_month(table: Table, raw: DataFrame, spec: FactSpec, month: date) -> Table:
    """Overwrite one month with rows recomputed from its raw events. Metadata columns are reset to null."""
    rebuilt = compact_monthly(
        filter_days(raw, spec, *month_bounds(month)),
        spec,
        get_null_policy(table.schema()),
    )
    return table.rewrite(
        month_partition(month),
        lambda stored: revise.with_null_metadata(rebuilt, stored, spec),
    )


def expire_before(table: Table, spec: FactSpec, cutoff: date) -> Table:
    """Enforce retention: drop the months before ``cutoff`` and zero out the earlier days of its own month."""
    affected_partitions = table.partitions_of(
        table.recover().read().filter(F.col(MONTH) < cutoff)
    )
    nulls = get_null_policy(table.schema())
    return table.rewrite(
        affected_partitions,
        lambda stored: revise.expire_days(stored, spec, cutoff, nulls),
    )


def add_metric(
    table: Table,
    raw: DataFrame,
    spec: FactSpec,
    metric: Metric,
    same_counts: bool = False,
) -> Table:
    """Add a metric array and backfill it for all history. Only that metric is read from the raw events.

    ``same_counts`` rejects raw events not yet loaded into the table, as a later load would double-count them.
    """
    packed = compact_monthly(
        raw, spec.only().plus(metric), get_null_policy(table.schema())
    )
    # Include the null partition so that an empty table also gets the new column.
    all_partitions = {None, *table.partitions()}
    return table.rewrite(
        all_partitions,
        lambda stored: revise.add_metric_array(
            stored, packed, spec, metric, same_counts
        ),
    )


def track_lateness(compact: DataFrame, spec: FactSpec, late: bool) -> DataFrame:
    """Add the two tracking columns of :func:`merge_late_events`, marking all events as late or all as on time."""
    late_count = (
        array_total(spec.count.array, "bigint") if late else F.lit(0).cast("bigint")
    )
    return _with_merge_action(
        compact.withColumn(f"late_{spec.count.label}", late_count), spec
    )


def _with_merge_action(compact: DataFrame, spec: FactSpec) -> DataFrame:
    late_count = F.col(f"late_{spec.count.label}")
    action = F.when(late_count == 0, "unchanged").when(
        late_count == array_total(spec.count.array, "bigint"), "inserted"
    )
    return compact.withColumn("merge_action", action.otherwise("updated"))


def merge_late_events(
    table: Table, late: DataFrame, spec: FactSpec, change: Change
) -> Table:
    """Merge late-arriving events into their slots, exactly once per ``change``.

    Each row tracks its late event count and a ``merge_action`` of inserted, updated or unchanged. Both may be
    null in rows that no merge has touched, unless :func:`track_lateness` initialized them.
    """
    merge_rules = {
        f"late_{spec.count.label}": lambda old, new: F.coalesce(
            old + new, old, new, F.lit(0)
        )
    }
    return table.merge(
        track_lateness(
            compact_monthly(late, spec, get_null_policy(table.schema())),
            spec,
            late=True,
        ),
        lambda stored, delta: _with_merge_action(
            revise.add_compact(stored, delta, spec, merge_rules), spec
        ),
        change,
        keys=spec.row_keys,
    )


def apply_restatements(
    table: Table,
    log: Table,
    corrections: DataFrame,
    spec: FactSpec,
    order_by: Sequence[str],
) -> Table:
    """Overwrite individual days with corrected daily rows, keeping the latest per entity and day by ``order_by``.

    ``log``, partitioned by the month of the date, stores each day's latest correction. Corrections can therefore
    be replayed or arrive out of order: an older one never overwrites a newer one.
    """
    day_keys = [*spec.keys, spec.date]
    correction_struct = F.struct(*order_by, *(metric.daily for metric in spec.metrics))

    def keep_latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(day_keys)
            .agg(F.max(correction_struct).alias("_claim"))
            .select(*day_keys, "_claim.*")
        )

    log.merge(
        keep_latest(corrections),
        lambda stored, new: keep_latest(stored.unionByName(new)),
        keys=day_keys,
    )
    months = log.partitions_of(corrections)
    nulls = get_null_policy(table.schema())
    return table.rewrite(
        months,
        lambda stored: revise.restate_daily_slots(
            stored, log.read(months), spec, nulls
        ),
    )
