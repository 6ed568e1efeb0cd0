"""Fault injection that simulates a crash at a given step of a table commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from monthfold import Table
from monthfold.sources.folders import move_files

FAILURE_POINTS = [
    "staged",
    "noted",
    "half published",
    "published",
    "emptied",
    "half moved",
]


@contextmanager
def stopped_at(step: str, table_name: str) -> Iterator[None]:
    """Inject a failure at ``step`` of the table's next commit and assert that the enclosed job raises it."""
    save_manifest = Table._save_manifest

    def save_or_fail(table: Table, manifest) -> None:
        was_pending = table.exists() and table._load_manifest().staged_path is not None
        transitions = {
            "published": (True, False),
            "emptied": (True, True),
            "half moved": (True, True),
        }
        if table.name != table_name or (
            was_pending,
            manifest.staged_path is not None,
        ) != transitions.get(step, (False, True)):
            return save_manifest(table, manifest)
        if step in ("noted", "half published", "half moved"):
            save_manifest(table, manifest)
        if step == "half published":
            for partition_value in table.partitions_of(
                table.spark.read.parquet(manifest.staged_path)
            ):
                table._entry.empty_partition(partition_value)
        if step == "half moved":
            partition_dir, *_ = table._partition_folders(manifest.staged_path).values()
            move_files(
                table.spark,
                f"{manifest.staged_path}/{partition_dir}",
                f"{table.path}/{partition_dir}",
            )
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_save_manifest", save_or_fail)
        yield
