"""File system utilities for shared cluster storage: scratch directories, control files and moving staged output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``. The catalog and the file writers resolve relative paths differently."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def count_files_and_bytes(
    spark: SparkSession, folder: str, subfolders: Iterable[str]
) -> tuple[int, int]:
    """Return the total file count and size in bytes of the given subdirectories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    summaries = [
        file_system.getContentSummary(hadoop_path.suffix(f"/{name}"))
        for name in subfolders
    ]
    return sum(summary.getFileCount() for summary in summaries), sum(
        summary.getLength() for summary in summaries
    )


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the files in ``source`` into ``target``, which need not exist. An interrupted move is safe to retry."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    moves = [(source_path, target_path)]
    if file_system.exists(target_path):
        files = [status.getPath() for status in file_system.listStatus(source_path)]
        moves = [(file, target_path.suffix(f"/{file.getName()}")) for file in files]
    for src, dst in moves:
        if not file_system.rename(src, dst):
            raise OSError(f"could not move {src.toString()} to {dst.toString()}")


class ControlFile:
    """A single-line text file on shared storage. An interrupted write leaves either the old or the new line.

    The new line is written to a temporary file first. Not every file system supports atomic rename, so reads
    fall back to a complete temporary file if the main file is missing or truncated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._file_system, self._path = _resolve_hadoop_path(spark, path)
        self._draft = self._path.suffix(".next")

    def read(self) -> str | None:
        """Return the stored line, or None if nothing has been written."""
        text = self._contents(self._path)
        if text is not None and text.endswith("\n"):
            return text
        temp_text = self._contents(self._draft)
        if temp_text is not None and temp_text.endswith("\n"):
            return temp_text
        if text is not None:
            raise OSError(f"{self._path.toString()} is damaged")
        return None

    def write(self, line: str) -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        uri = self._path.toUri()
        hadoop_conf = self._file_system.getConf()
        self._create(self._draft, line + "\n")
        if hadoop_conf.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl"):
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(uri, hadoop_conf).rename(
                self._draft, self._path, options
            )
        else:
            self._create(self._path, line + "\n")

    def _contents(self, path) -> str | None:
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _create(self, path, text: str) -> None:
        # Skip the local checksum file: it would be replaced separately and could get out of sync with the data.
        file_system = self._file_system
        if is_instance_of(
            self._spark.sparkContext._gateway,
            file_system,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        ):
            file_system = file_system.getRawFileSystem()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder:
    """A new, uniquely named directory. It is the only kind of path that this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._file_system, self._path = _resolve_hadoop_path(
            spark, f"{parent.rstrip('/')}/monthfold-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._path)
        self.path: str = self._path.toString()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthfold-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    folder = ManagedFolder(spark, checkpoint_root(spark))
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch space.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so that long-running streams do not accumulate files."""
    folder = ManagedFolder(rows.sparkSession, checkpoint_root(rows.sparkSession))
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.remove()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
