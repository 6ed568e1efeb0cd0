"""Partitioned Spark tables that support crash-safe updates of a few months at a time.

Plain files have no transactions, so an overwrite that fails midway loses the table. New rows are therefore
written to a staging directory, committed to the table's manifest, and only then moved into place, after Spark has
truncated the target partitions. A failure before the commit changes nothing; after it, the next writer completes
the move. Each table supports only one writer at a time.
"""

from __future__ import annotations

import atexit
import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthfold.functions.dates import day_of, month_of
from monthfold.functions.sql import all_of, identifier, union_by_name, string_literal
from monthfold.sources.catalog import NULL_PARTITION, CatalogEntry
from monthfold.sources.files import scan_table
from monthfold.sources.folders import (
    ControlFile,
    ManagedFolder,
    count_files_and_bytes,
    move_files,
    list_folder,
    qualify_path,
    create_scratch_folder,
    set_aside,
)
from monthfold.spec import MONTH

logger = logging.getLogger(__name__)

TABLE_FORMATS = ("parquet", "orc")
# Optional derived columns for data skipping. They are visible in SQL but dropped by `Table.read`.
DERIVED_MONTH = "partition_month"
DERIVED_DAY = "pruning_day"
# Broadcast the join keys when a merge has at most this many source rows.
BROADCAST_KEYS = 500_000
# Compact partitions once their file count exceeds one per FILE_BYTES of data plus SPARE_FILES per partition.
FILE_BYTES = 32 * 1024**2
SPARE_FILES = 4
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

Partitions = Collection[str | None]


def month_partition(day: date) -> Partitions:
    """Return the partition containing ``day`` in a table partitioned by month."""
    return [day.replace(day=1).isoformat()]


class Change(NamedTuple):
    """Idempotency key for a write, identifying a delivery or a numbered streaming micro-batch."""

    source: str
    version: int = 0


@dataclass
class _Manifest:
    """Table metadata, present in the table directory once the table is fully written.

    Attributes:
        layout: the file format and partition column, which every later table handle must match.
        applied: the latest applied version for each change source.
        revision: an ID that changes whenever the data files do.
        staged_path: the staging location of a committed but unpublished change, if any.
        to_empty: the partitions that the pending change still has to truncate.
    """

    schema: dict
    layout: str
    applied: dict[str, int]
    revision: str = field(default_factory=lambda: uuid.uuid4().hex)
    staged_path: str | None = None
    to_empty: list[str | None] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()


class Warehouse:
    """A directory of tables and the catalog database that exposes them to SQL."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        table_format: str = "parquet",
        database: str | None = None,
    ) -> None:
        """If ``location`` is omitted, tables are stored in scratch space and deleted when the application exits."""
        if table_format not in TABLE_FORMATS:
            raise ValueError(
                f"table_format must be one of {TABLE_FORMATS}, not {table_format!r}"
            )
        self.spark = spark
        self.location = (
            create_scratch_folder(spark)
            if location is None
            else qualify_path(spark, location)
        )
        self.table_format = table_format
        self.database = (
            database
            or f"monthfold_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {string_literal(self.location)}"
        )
        if (
            location is None
            and database is None
            and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            atexit.register(self._drop_scratch_database)

    def name_of(self, table_name: str) -> str:
        """Return the database-qualified SQL name of a table."""
        return f"{identifier(self.database)}.{identifier(table_name)}"

    def attach(self, name: str, path: str) -> str:
        """Register Parquet files as a view without copying them, and return its qualified SQL name."""
        sql_name = self.name_of(name)
        quoted_path = identifier(qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name} AS SELECT * FROM parquet.{quoted_path}"
        )
        return sql_name

    def table(
        self,
        name: str,
        sort_by: Sequence[str] = (),
        *,
        partition_by: str = MONTH,
        by_month_of: str | None = None,
        with_day_of: str | None = None,
    ) -> Table:
        """Return a handle to a table, which need not exist yet.

        Args:
            sort_by: the sort columns within each file, which let lookups skip row groups.
            partition_by: the partition column.
            by_month_of: partition by the month of this date or timestamp column instead of ``partition_by``.
            with_day_of: also store the date of this timestamp column as ``DERIVED_DAY``. Spark can skip row groups
                for filters on dates, but not for filters on timestamps without a time zone.
        """
        if not name.isidentifier():
            raise ValueError(
                f"a table's name is also its folder's and must be a plain word, not {name!r}"
            )
        source_columns = {DERIVED_MONTH: by_month_of, DERIVED_DAY: with_day_of}
        derived = {
            column: source for column, source in source_columns.items() if source
        }
        return Table(
            self,
            name,
            tuple(sort_by),
            DERIVED_MONTH if by_month_of else partition_by,
            derived,
        )

    def _drop_scratch_database(self) -> None:
        """Drop the scratch database so that a persistent catalog does not reference files deleted at exit."""
        if self.spark.sparkContext._jsc is not None:
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {identifier(self.database)} CASCADE"
            )


class Table:
    """A partitioned table in a :class:`Warehouse`."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        sort_by: tuple[str, ...],
        partition_by: str,
        derived: dict[str, str],
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        self.sql_name = warehouse.name_of(name)
        self.path = f"{warehouse.location}/{name}"
        self.partition_by = partition_by
        self._sort_by = sort_by
        self._derived = derived
        self._layout = f"{warehouse.table_format} partitioned by {partition_by}"
        self._entry = CatalogEntry(
            self.spark, self.sql_name, self.path, warehouse.table_format, partition_by
        )
        self._manifest_file = ControlFile(self.spark, f"{self.path}/_manifest.json")
        self._opened_revision: str | None = None

    def exists(self) -> bool:
        return self._load_manifest() is not None

    def applied_version(self, source: str) -> int | None:
        """Return the latest version applied from ``source`` since the table was last replaced."""
        manifest = self._load_manifest()
        return manifest.applied.get(source) if manifest else None

    def has(self, change: Change | None) -> bool:
        version = self.applied_version(change.source) if change else None
        return version is not None and version >= change.version

    def register(self) -> str:
        """Sync the session catalog with the table's current state and return its qualified SQL name."""
        if self._open().staged_path:
            raise RuntimeError(
                f"{self.path} is in the middle of a change; wait for its job, or run that job again"
            )
        return self.sql_name

    def schema(self) -> StructType:
        """Return the stored schema, including the column metadata it was written with."""
        return self._open().struct

    def read(
        self, partitions: Partitions | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, or selected partitions, through the catalog in the original column order.

        The ``where`` predicate may also reference derived columns.
        """
        schema = self.schema()
        df = scan_table(self.spark, self.register()).selectExpr(
            *map(identifier, schema.names)
        )
        if partitions is not None:
            column = F.col(self.partition_by)
            dtype = schema[self.partition_by].dataType
            partition_filter = column.isin(
                [F.lit(value).cast(dtype) for value in partitions if value is not None]
            )
            df = df.filter(
                partition_filter | column.isNull()
                if None in partitions
                else partition_filter
            )
        return (df if where is None else df.filter(where)).drop(*self._derived)

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``df``. Their count is bounded by date range, not data volume."""
        return set(self._rows_per_partition(df))

    def partitions(self) -> set[str | None]:
        """Recover any interrupted change and return the existing partitions. Intended for writers only."""
        self.recover()
        return set(self._partition_folders(self.path))

    def replace(
        self, df: DataFrame, *changes: Change | None, gather: bool = True
    ) -> Table:
        """Create or fully overwrite the table. If the write fails, the previous data remains readable.

        ``gather`` rebalances each partition's rows into evenly sized files, which requires a shuffle. Disable it
        for bulk data that is already roughly in partition order.
        """
        logger.info("replacing %s", self.path)
        df = self._gathered(df) if gather else self._with_derived(df)
        manifest = _Manifest(
            df.schema.jsonValue(), self._layout, dict(filter(None, changes))
        )
        if self.exists():
            self._open()
            manifest.to_empty = list(self.partitions())
            return self._commit(df, manifest)
        writer = self._writer(df).mode("overwrite")
        writer.options(path=self.path, partitionOverwriteMode="static").saveAsTable(
            self.sql_name
        )
        self._entry.mark(manifest.revision)
        self._save_manifest(manifest)
        return self

    def append(self, df: DataFrame, change: Change | None = None) -> Table:
        """Append rows to an existing table. The write is idempotent only if ``change`` is given."""
        return self._change(change, lambda: self._gathered(df))

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: Change | None = None,
        *,
        keys: Sequence[str] = (),
        also: Partitions = (),
    ) -> Table:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(target_df, df)``; create the table if needed.

        ``df`` is evaluated once. Pass the join columns as ``keys`` if ``merge_fn`` leaves unmatched target rows
        unchanged: unless ``df`` is too large to broadcast its keys, those rows are then copied without a shuffle.
        ``also`` lists additional partitions that ``merge_fn`` may modify.
        """
        if not self.exists():
            return self.replace(df, change)
        if self.has(change):
            return self.recover()
        with set_aside(df) as source_df:
            row_counts = self._rows_per_partition(source_df)
            partitions = {*row_counts, *also}
            if not keys or sum(row_counts.values()) > BROADCAST_KEYS:
                return self.rewrite(
                    partitions, lambda target_df: merge_fn(target_df, source_df), change
                )

            def merge_with_broadcast() -> DataFrame:
                target_df = self.read(partitions)
                source_keys = F.broadcast(source_df.select(*keys))
                join_condition = all_of(
                    target_df[key].eqNullSafe(source_keys[key]) for key in keys
                )
                merged_df = merge_fn(
                    target_df.join(source_keys, join_condition, "semi"), source_df
                )
                self._require_stored_columns(merged_df, target_df.schema)
                unmatched_df = target_df.join(source_keys, join_condition, "anti")
                if self._is_fragmented(partitions):
                    return self._gathered(union_by_name(merged_df, unmatched_df))
                return union_by_name(
                    self._gathered(merged_df), self._with_derived(unmatched_df)
                )

            return self._change(change, merge_with_broadcast, partitions)

    def rewrite(
        self,
        partitions: Partitions,
        transform_fn: Callable[[DataFrame], DataFrame],
        change: Change | None = None,
    ) -> Table:
        """Overwrite the given partitions with ``transform_fn`` applied to their rows, leaving all others unchanged.

        ``transform_fn`` may update, insert and delete rows in those partitions and may add columns. If ``change``
        is given, it is applied exactly once, even if the job is interrupted or retried.
        """
        prepare_fn = self._gathered if len(partitions) > 1 else self._with_derived
        return self._change(
            change, lambda: prepare_fn(transform_fn(self.read(partitions))), partitions
        )

    def recover(self) -> Table:
        """Finish the change that a stopped job left half published, if there is one."""
        manifest = self._load_manifest()
        if manifest and manifest.staged_path:
            logger.warning(
                "finishing an interrupted change of %s from %s",
                self.path,
                manifest.staged_path,
            )
            self._publish(self._open())
            self._open()
        return self

    def _change(
        self,
        change: Change | None,
        build_fn: Callable[[], DataFrame],
        overwrite_partitions: Partitions | None = None,
    ) -> Table:
        """Write the result of ``build_fn``, replacing ``overwrite_partitions``, unless ``change`` is already applied."""
        if self.recover().has(change):
            logger.info("%s already has %s", self.path, change)
            return self
        manifest = self._open()
        manifest.applied.update([change] if change else [])
        if overwrite_partitions is not None and not overwrite_partitions:
            self._save_manifest(manifest)
            return self

        df, table_schema = build_fn(), manifest.struct
        self._require_stored_columns(df, table_schema)
        columns = [
            table_schema[column.name] if column.name in table_schema.names else column
            for column in df.schema
        ]
        manifest.schema = StructType(columns).jsonValue()
        manifest.to_empty = list(
            self.partitions().intersection(overwrite_partitions or ())
        )
        return self._commit(df, manifest, overwrite_partitions)

    def _commit(
        self,
        df: DataFrame,
        manifest: _Manifest,
        allowed_partitions: Partitions | None = None,
    ) -> Table:
        """Stage ``df`` in its final file layout, record it in ``manifest`` and publish it."""
        staging = ManagedFolder(self.spark, f"{self.warehouse.location}/_staging")
        manifest.staged_path = f"{staging.path}/rows"
        try:
            self._writer(df).save(manifest.staged_path)
            staged_partitions = set(self._partition_folders(manifest.staged_path))
            if allowed_partitions is not None and (
                unexpected := staged_partitions.difference(allowed_partitions)
            ):
                raise ValueError(
                    f"the change has rows outside the partitions of {self.name} that it names: {unexpected}"
                )
        except Exception:
            staging.remove()
            raise
        logger.info("moving %d partitions into %s", len(staged_partitions), self.path)
        self._save_manifest(manifest)
        self._entry.update(manifest.struct, self._publish(manifest), staged_partitions)
        staging.remove()
        self._open()
        return self

    def _publish(self, manifest: _Manifest) -> str:
        """Move the staged partitions into the table and return its new revision. Safe to retry."""
        staged_folders = self._partition_folders(manifest.staged_path)
        if manifest.to_empty:
            self._empty_folders(
                [
                    staged_folders[value]
                    for value in manifest.to_empty
                    if value in staged_folders
                ]
            )
            for value in set(manifest.to_empty).difference(staged_folders):
                self._entry.empty_partition(value)
            # Record the truncation before moving any new files in, so that a retry never deletes them.
            manifest.to_empty = []
            self._save_manifest(manifest)
        for folder in staged_folders.values():
            move_files(
                self.spark, f"{manifest.staged_path}/{folder}", f"{self.path}/{folder}"
            )
        published_manifest = _Manifest(
            manifest.schema, manifest.layout, manifest.applied
        )
        self._save_manifest(published_manifest)
        return published_manifest.revision

    def _empty_folders(self, folders: Sequence[str]) -> None:
        """Overwrite partition directories with an empty DataFrame. Writing by path lets this run in parallel."""
        empty_df = self.spark.range(0).withColumn(self.partition_by, F.lit(0))

        def truncate_partition(folder: str) -> None:
            writer = empty_df.write.options(
                partitionOverwriteMode="static", **_NO_SUCCESS_FILE_OPTIONS
            )
            writer.parquet(
                f"{self.path}/{folder}", mode="overwrite", partitionBy=self.partition_by
            )

        with ThreadPoolExecutor() as pool:
            list(pool.map(truncate_partition, folders))

    def _open(self) -> _Manifest:
        """Return the manifest after syncing the session catalog with it, including changes from other writers."""
        manifest = self._load_manifest()
        if manifest is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        if manifest.layout != self._layout:
            raise ValueError(f"{self.path} holds {manifest.layout}, not {self._layout}")
        if manifest.revision != self._opened_revision:
            if not self._entry.describes(manifest.revision):
                self._entry.update(manifest.struct, manifest.revision)
            self.spark.catalog.refreshTable(self.sql_name)
            self._opened_revision = manifest.revision
        return manifest

    def _load_manifest(self) -> _Manifest | None:
        text = self._manifest_file.read()
        return _Manifest(**json.loads(text)) if text else None

    def _save_manifest(self, manifest: _Manifest) -> None:
        self._manifest_file.write(json.dumps(asdict(manifest)))

    def _require_stored_columns(self, df: DataFrame, table_schema: StructType) -> None:
        dtypes = dict(df.dtypes)
        if mismatches := [
            column.name
            for column in table_schema
            if dtypes.get(column.name) != column.dataType.simpleString()
        ]:
            raise ValueError(
                f"the change would drop or retype columns of {self.name}: {mismatches}"
            )

    def _partition_folders(self, parent: str) -> dict[str | None, str]:
        """Map each partition value to its directory name."""
        prefix = f"{self.partition_by}="
        names = [
            name for name in list_folder(self.spark, parent) if name.startswith(prefix)
        ]
        values = (unquote(name.removeprefix(prefix)) for name in names)
        return {
            None if value == NULL_PARTITION else value: name
            for value, name in zip(values, names)
        }

    def _is_fragmented(self, partitions: Partitions) -> bool:
        names = [
            name
            for value, name in self._partition_folders(self.path).items()
            if value in partitions
        ]
        file_count, total_bytes = count_files_and_bytes(self.spark, self.path, names)
        return file_count > total_bytes / FILE_BYTES + SPARE_FILES * len(names)

    def _rows_per_partition(self, df: DataFrame) -> dict[str | None, int]:
        return dict(
            self._with_derived(df)
            .groupBy(F.col(self.partition_by).cast("string"))
            .count()
            .collect()
        )

    def _with_derived(self, df: DataFrame) -> DataFrame:
        transforms = {DERIVED_MONTH: month_of, DERIVED_DAY: day_of}
        return df.withColumns(
            {
                column: transforms[column](source)
                for column, source in self._derived.items()
            }
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add derived columns and rebalance by partition. Unlike repartition, this splits large months across tasks."""
        return self._with_derived(df).hint("rebalance", self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(self.partition_by, *self._sort_by)
        return sorted_df.write.format(self.warehouse.table_format).partitionBy(
            self.partition_by
        )
