"""Source file readers. A data directory contains one ``<name>.parquet`` file or directory per feed or dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthfold.sources.schemas import FEED_SCHEMAS

# Cap the micro-batch size so that little work is lost if a job is interrupted while processing a backlog.
BYTES_PER_BATCH = 256 * 1024**3
# By default Spark silently skips files over a week older than the newest, which can affect copied or restored files.
UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"


def scan_parquet(spark: SparkSession, uri: str, **options: str) -> DataFrame:
    """Read Parquet from any Hadoop-compatible URI, inferring the schema from the files.

    The options are also passed to the file system, so they can include object store access settings.
    """
    return spark.read.options(**options).parquet(uri)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table from the session catalog."""
    return spark.read.table(name)


def source_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, source_path(data_dir, name))


def stream_source(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's existing and newly arriving files as a stream, using its declared schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).options(
        maxFileAge=UNLIMITED_FILE_AGE, **rate_limit
    )
    # A literal path must be a directory. A glob can also match a single file or a path that does not exist yet.
    return reader.parquet(source_path(data_dir, "{" + name + "}"))
