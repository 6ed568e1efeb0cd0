"""Track the source files ingested into a table so that each is processed exactly once.

Files are identified by a content fingerprint (row count and sum of row hashes), not by path. Individual rows are
never deduplicated, because repeated events must be counted. For the same reason, identical files in one directory
are all ingested.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.sql import identifier, union_by_name
from monthfold.sources.tables import Change, Table

DELIVERIES = "deliveries"
_FINGERPRINT_COLUMNS = ["row_count", "content_hash", "copy_number"]


def file_fingerprints(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each scanned file's ``path`` and a fingerprint of ``columns`` that is independent of row order."""
    checksum = F.sum(
        F.xxhash64(*map(identifier, columns)).cast("decimal(38, 0)")
    ).alias("content_hash")
    files = events.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("row_count"), checksum
    )
    duplicate_window = Window.partitionBy("row_count", "content_hash").orderBy("path")
    return files.withColumn("copy_number", F.row_number().over(duplicate_window))


class IngestedFileLog:
    """Log of the files ingested into a table, stored in a small sidecar table.

    Writes alternate between the log's two partitions. The target table's applied version selects the active one,
    so a file list and its corresponding rows are committed atomically.
    """

    def __init__(self, table: Table) -> None:
        self._table = table
        self._ledger = table.warehouse.table(
            f"{table.name}_{DELIVERIES}", partition_by="turn"
        )

    def known(self) -> DataFrame | None:
        """Return the ingested files, or None if the table was built without file tracking."""
        version = self._table.applied_version(DELIVERIES)
        return None if version is None else self._listed(version)

    def change_to(self, files: DataFrame | None) -> Change | None:
        """Stage ``files`` as the table's complete file list and return the change to commit with their rows."""
        if files is None:
            return None
        last_version = self._table.applied_version(DELIVERIES)
        version = 0 if last_version is None else last_version + 1
        log_entries = files.select(
            "path", *_FINGERPRINT_COLUMNS, F.lit(version % 2).alias("turn")
        )
        if self._ledger.exists():
            self._ledger.rewrite([str(version % 2)], lambda _: log_entries)
        else:
            self._ledger.replace(log_entries, gather=False)
        return Change(DELIVERIES, version)

    def take_in(
        self,
        events: DataFrame,
        columns: Sequence[str],
        write_fn: Callable[[DataFrame, Change], object],
    ) -> Table:
        """Call ``write_fn`` with the events from files that have not been ingested yet, if there are any."""
        files = file_fingerprints(events, columns)
        if (ingested := self.known()) is not None:
            # Only new files have a non-null path in the log.
            files = union_by_name(
                files.join(ingested, _FINGERPRINT_COLUMNS, "anti"),
                ingested.drop("path"),
            ).hint("rebalance")
        change = self.change_to(files)
        new_files = self._listed(change.version).filter(F.isnotnull("path"))
        if not new_files.isEmpty():
            write_fn(
                events.join(
                    new_files,
                    events.metadataColumn("_metadata")["file_path"]
                    == new_files["path"],
                    "semi",
                ),
                change,
            )
        return self._table.recover()

    def _listed(self, version: int) -> DataFrame:
        return self._ledger.recover().read([str(version % 2)]).drop("turn")
