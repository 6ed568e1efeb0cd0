"""Streaming jobs that maintain the raw, daily and compact tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthfold.operators.pack import NullPolicy, compact_daily, compact_monthly
from monthfold.operators.revise import add_compact, add_daily
from monthfold.operators.rollup import (
    add_year,
    filter_attributable_events,
    daily_rollup,
)
from monthfold.sources.tables import Change, Table
from monthfold.spec import YEAR, FactSpec, Metric
from monthfold.streaming.batches import (
    first_deliveries,
    merge_batch,
    start_foreach_batch,
    create_stream_writer,
)


def append_raw(
    events: DataFrame, spec: FactSpec, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append events unchanged to a table partitioned by year.

    Spark's file sink logs the files of each committed batch, and queries that read the table by name see only
    those files, so every source file is included exactly once.
    """
    writer = create_stream_writer(add_year(events, spec), table, every)
    return writer.toTable(
        table.sql_name,
        format=table.warehouse.table_format,
        partitionBy=YEAR,
        path=table.path,
    )


def maintain_daily(
    events: DataFrame,
    spec: FactSpec,
    table: Table,
    every: str | None = None,
    replace: bool = False,
) -> StreamingQuery:
    """Incrementally update a daily fact table to match a rollup of all events received so far."""

    def process_batch(batch: DataFrame, change: Change) -> None:
        merge_batch(
            table,
            daily_rollup(batch, spec),
            partial(add_daily, spec=spec),
            change,
            [*spec.keys, spec.date],
        )

    return start_foreach_batch(
        events.select(spec.sources), table, process_batch, every, replace
    )


def maintain_compact(
    events: DataFrame,
    spec: FactSpec,
    table: Table,
    null_policy: NullPolicy = "blank",
    every: str | None = None,
    replace: bool = False,
    optional: Sequence[Metric] = (),
) -> StreamingQuery:
    """Incrementally update a compact fact table to match a full build from all events received so far.

    Metrics in ``optional`` are also updated if their array columns have been added to the table.
    """
    full_spec = reduce(FactSpec.plus, optional, spec)

    def process_batch(batch: DataFrame, change: Change) -> None:
        table_spec = (
            full_spec.within(table.schema().names) if change.version > 0 else spec
        )
        compact_facts = compact_monthly(batch, table_spec, null_policy)
        merge_batch(
            table,
            compact_facts,
            partial(add_compact, spec=table_spec),
            change,
            spec.row_keys,
        )

    return start_foreach_batch(
        events.select(full_spec.sources), table, process_batch, every, replace
    )


def maintain_deduplicated(
    events: DataFrame,
    spec: FactSpec,
    table: Table,
    event_id: str,
    every: str | None = None,
    replace: bool = False,
) -> StreamingQuery:
    """Incrementally update a compact fact table, deduplicating events however late they are redelivered.

    Each row also stores its latest event time. Events with a null entity key or event time are dropped.
    """
    last_time_col = f"last_{spec.time}"

    def merge_facts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return add_compact(existing, updates, spec, {last_time_col: F.greatest})

    def process_batch(batch: DataFrame, change: Change) -> None:
        with first_deliveries(batch, table, event_id, spec.time, change) as new_events:
            daily_facts = daily_rollup(
                new_events, spec, F.max(spec.time).alias(last_time_col)
            )
            compact_facts = compact_daily(
                daily_facts, spec, "drop", [F.max(last_time_col).alias(last_time_col)]
            )
            merge_batch(table, compact_facts, merge_facts, change, spec.row_keys)

    return start_foreach_batch(
        filter_attributable_events(events, spec).select(event_id, *spec.sources),
        table,
        process_batch,
        every,
        replace,
    )
