"""Streaming job that sessionizes events into a sessions table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from monthfold.functions.dates import overlaps_months
from monthfold.operators.rollup import filter_attributable_events, get_distinct_months
from monthfold.operators.sessions import (
    DEFAULT_GAP,
    SESSION_END,
    SESSION_START,
    build_event_spans,
    merge_spans,
)
from monthfold.sources.tables import (
    DERIVED_DAY,
    DERIVED_MONTH,
    Change,
    Partitions,
    Table,
    Warehouse,
)
from monthfold.spec import FactSpec
from monthfold.streaming.batches import first_deliveries, start_foreach_batch


def sessions_table(warehouse: Warehouse, name: str, spec: FactSpec) -> Table:
    """Return a table that is partitioned by session start month and also stores the session end date."""
    return warehouse.table(
        name, spec.keys, by_month_of=SESSION_START, with_day_of=SESSION_END
    )


def maintain_sessions(
    events: DataFrame,
    spec: FactSpec,
    table: Table,
    event_id: str,
    gap: timedelta = DEFAULT_GAP,
    every: str | None = None,
    replace: bool = False,
) -> StreamingQuery:
    """Incrementally update a :func:`sessions_table` to match the sessions of all events received so far.

    Open and closed sessions are stored the same way. Any session may later be extended or merged with another,
    but only sessions of the entities in the current batch are recomputed.
    """

    def merge_sessions(existing: DataFrame, spans: DataFrame) -> DataFrame:
        return merge_spans(existing.select(spans.columns).union(spans), spec, gap)

    def process_batch(batch: DataFrame, change: Change) -> None:
        with first_deliveries(batch, table, event_id, spec.time, change) as new_events:
            spans = build_event_spans(new_events, spec, gap)
            if change.version == 0:
                table.replace(merge_spans(spans, spec, gap), change)
            else:
                table.merge(
                    spans,
                    merge_sessions,
                    change,
                    keys=spec.keys,
                    also=_find_affected_months(table, new_events, spec, gap),
                )

    valid_events = filter_attributable_events(events, spec).select(
        event_id, *spec.keys, spec.time
    )
    return start_foreach_batch(valid_events, table, process_batch, every, replace)


def _find_affected_months(
    table: Table, events: DataFrame, spec: FactSpec, gap: timedelta
) -> Partitions:
    """Return the start months of stored sessions that may be within ``gap`` of an event for the same entity.

    Later months are skipped by partition pruning, and row groups in earlier months by session end date.
    """
    overlap_filter = overlaps_months(
        DERIVED_MONTH,
        DERIVED_DAY,
        get_distinct_months(events, spec.time),
        margin_days=gap.days + 1,
    )
    entities = events.select(*spec.keys).distinct()
    return table.partitions_of(
        table.recover()
        .read(where=overlap_filter)
        .join(entities, list(spec.keys), "semi")
    )
