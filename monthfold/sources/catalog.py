"""Synchronize a table's Spark catalog entry with its data files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import NumberFormatException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from monthfold.functions.sql import identifier, string_literal
from monthfold.sources.files import scan_table
from monthfold.sources.folders import path_exists

REVISION_PROPERTY = "monthfold.revision"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog entry for an external, partitioned table. A table property records the data revision it reflects."""

    spark: SparkSession
    name: str
    path: str
    table_format: str
    partition_by: str

    def describes(self, revision: str) -> bool:
        if not self.spark.catalog.tableExists(self.name):
            return False
        return (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{REVISION_PROPERTY}')")
            .first()
            .value
            == revision
        )

    def mark(self, revision: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{REVISION_PROPERTY}' = {string_literal(revision)})"
        )

    def update(
        self,
        schema: StructType,
        revision: str,
        new_partitions: Collection[str | None] | None = None,
    ) -> None:
        """Create the entry, or sync its columns and partitions with the data files.

        Pass the partitions added since the last sync as ``new_partitions`` to avoid listing the table directory.
        """
        if not self._has_columns(schema):
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING {self.table_format} "
                f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({identifier(self.partition_by)}) "
                f"LOCATION {string_literal(self.path)}"
            )
            new_partitions = None
        if new_partitions is None:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        elif new_partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._partition, new_partitions))}"
            )
        self.mark(revision)

    def empty_partition(self, value: str | None) -> None:
        """Truncate one partition by overwriting it with an empty result."""
        nulls = ", ".join(
            "NULL"
            for name in scan_table(self.spark, self.name).columns
            if name != self.partition_by
        )
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {self._partition(value)} SELECT {nulls} WHERE false"
            )
        except NumberFormatException:
            # Spark truncates the null partition of a numeric column, but then fails to parse its name as a number.
            if value is not None or path_exists(
                self.spark, f"{self.path}/{self.partition_by}={NULL_PARTITION}"
            ):
                raise

    def _has_columns(self, schema: StructType) -> bool:
        """Return whether the entry exists and is compatible with ``schema``. If so, add any missing columns."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        catalog_types = dict(scan_table(self.spark, self.name).dtypes)
        if not catalog_types.items() <= {
            (column.name, column.dataType.simpleString()) for column in schema
        }:
            return False
        if new_columns := [
            column for column in schema if column.name not in catalog_types
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )
        return True

    def _partition(self, value: str | None) -> str:
        return f"PARTITION ({identifier(self.partition_by)} = {string_literal(value)})"
