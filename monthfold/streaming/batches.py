"""Shared streaming helpers for query startup, exactly-once micro-batch merges and event deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from monthfold.functions.dates import month_of
from monthfold.sources.folders import path_exists, set_aside
from monthfold.sources.tables import Change, Table
from monthfold.spec import MONTH

STREAM = "stream"


def is_streamed(table: Table) -> bool:
    """Return whether a stream has written to the table since its last batch build."""
    return table.applied_version(STREAM) is not None


def _checkpoint_path(table: Table) -> str:
    return f"{table.warehouse.location}/_checkpoints/{table.name}"


def create_stream_writer(
    events: DataFrame, table: Table, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints in the warehouse of ``table``, so that a restart can resume.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until it is stopped. Otherwise
    it processes all available data and terminates.
    """
    writer = events.writeStream.option("checkpointLocation", _checkpoint_path(table))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    events: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, Change], object],
    every: str | None,
    replace: bool,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and the change ``table`` must record.

    A new stream reads its source from the beginning, so its first batch (version 0) rebuilds the table. An
    existing table that this stream did not write raises an error unless ``replace`` is set.
    """

    def check_overwrite_allowed() -> None:
        if table.exists() and not replace:
            raise RuntimeError(
                f"{table.name} was not written by this stream; ask for replace to rebuild it"
            )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        applied_version = table.applied_version(STREAM)
        if batch_id == 0 and applied_version != 0:
            check_overwrite_allowed()
        if batch_id > 0 and applied_version not in (batch_id - 1, batch_id):
            raise RuntimeError(
                f"{table.name} was replaced since this stream last wrote to it, so adding batch {batch_id} "
                "could count events twice; start again from an empty checkpoint"
            )
        process_batch(batch, Change(STREAM, batch_id))

    if not path_exists(table.spark, f"{_checkpoint_path(table)}/offsets"):
        check_overwrite_allowed()
    return create_stream_writer(events, table, every).foreachBatch(on_batch).start()


def merge_batch(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    change: Change,
    keys: Sequence[str],
) -> Table:
    """Upsert a micro-batch into ``table`` on ``keys``, or overwrite the table if this is the first batch."""
    return (
        table.merge(updates, merge_fn, change, keys=keys)
        if change.version > 0
        else table.replace(updates, change)
    )


@contextmanager
def first_deliveries(
    batch: DataFrame, table: Table, event_id: str, time: str, change: Change
) -> Iterator[DataFrame]:
    """Yield the batch's events, deduplicated within and across batches, then record their IDs as seen.

    Duplicates are exact copies and so fall in the same month. The seen-IDs lookup therefore reads only the
    batch's month partitions, from the batch's minimum ID upward. Each ID is stored with its batch ID, so a
    replayed batch ignores the entries written by an interrupted attempt.
    """
    seen_ids_table = table.warehouse.table(f"{table.name}_seen_ids", [event_id])
    new_events = batch.distinct()
    if change.version > 0:
        months, min_id = batch.agg(
            F.collect_set(month_of(time)).cast("array<string>"), F.min(event_id)
        ).first()
        seen_ids = seen_ids_table.recover().read(
            months, (F.col("batch_id") < change.version) & (F.col(event_id) >= min_id)
        )
        new_events = new_events.join(
            seen_ids.select(event_id, "batch_id"), event_id, "left"
        )
        # Avoid an anti join: Spark would push it below the distinct and shuffle all duplicates of an ID to one task.
        new_events = new_events.filter(F.col("batch_id").isNull()).drop("batch_id")

    with set_aside(new_events) as events:
        yield events
        new_ids = events.select(
            event_id,
            F.lit(change.version).alias("batch_id"),
            month_of(time).alias(MONTH),
        )
        if change.version > 0:
            seen_ids_table.append(new_ids, change)
        else:
            seen_ids_table.replace(new_ids, gather=False)
