"""Duplicate detection across billions of fingerprints.

A corpus has about as many fingerprints as words, too many for one Spark row each. They are packed for the
shuffle into one binary value per input chunk and hash bucket. Each chunk is first resolved map-side, and only
unresolved occurrences are partitioned by fingerprint. Resolved occurrences are salted across all buckets, so a
passage that appears in every document does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthfold.llm.documents import KEY_COLUMNS
from monthfold.llm.words import (
    flatten_bytes,
    pack_records,
    run_starts,
    slice_by_text_bytes,
)

# ``check`` extends the fingerprint to 96 bits where a hash collision would change the result.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("key_id", "<i8"),
        ("key_hash", "<i8"),
        ("position", "<i4"),
        ("check", "<u4"),
    ]
)
CHUNK_OCCURRENCES = 500_000
BUCKET_TEXT_BYTES = 8 << 20

# Takes occurrences grouped by fingerprint and a mask of group starts. Returns two masks: the duplicates, and
# the occurrences that must be shuffled for comparison with other chunks.
SelectionRule = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def occurs_twice(
    records: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select all occurrences of fingerprints that appear more than once."""
    return ~(first & np.roll(first, -1)), first


def occurs_in_earlier_document(
    records: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select occurrences whose fingerprint also appears in a document with a smaller id."""
    min_ids = np.minimum.reduceat(records["key_id"], np.flatnonzero(first))
    in_later_doc = records["key_id"] > min_ids[np.cumsum(first) - 1]
    return in_later_doc, ~in_later_doc


def bucket_count(total_text_bytes: int) -> int:
    """Return a bucket count that scales with the corpus so each bucket fits in task memory."""
    return total_text_bytes // BUCKET_TEXT_BYTES + 1


def build_occurrences(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    check_hashes: np.ndarray | int = 0,
) -> np.ndarray:
    """Build occurrence records for the fingerprints at ``positions`` in the given rows of the batch."""
    records = np.empty(len(row_indices), OCCURRENCE_DTYPE)
    records["fingerprint"], records["check"], records["position"] = (
        hashes,
        check_hashes >> 32,
        positions,
    )
    for name in KEY_COLUMNS:
        records[name] = batch[name].to_numpy()[row_indices]
    return records


def iter_chunks(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into non-empty chunks of at least ``size`` elements; the last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)


def find_repeats(
    texts: DataFrame,
    scan: Callable[[pa.RecordBatch], np.ndarray],
    rule: SelectionRule,
    num_buckets: int,
) -> DataFrame:
    """Return the key, ``position`` and ``fingerprint`` of occurrences selected by ``rule``; some may appear twice.

    ``scan`` returns the occurrence records (see :func:`build_occurrences`) for a small batch of ``texts``.
    """

    def partition_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            map(scan, slice_by_text_bytes(batches)), CHUNK_OCCURRENCES
        ):
            records, first = _group_by_fingerprint(chunk)
            is_duplicate, is_unresolved = rule(records, first)
            resolved = records.compress(is_duplicate)
            unresolved = records.compress(is_unresolved)
            bucket_ids = (unresolved["fingerprint"] >> np.uint64(32)) * np.uint64(
                num_buckets
            ) >> np.uint64(32)
            salt = (chunk["key_id"][0] ^ chunk["key_hash"][0]) % num_buckets
            yield _pack_by_bucket(unresolved, bucket_ids, settled=False)
            yield _pack_by_bucket(
                resolved,
                (np.arange(len(resolved)) // 1024 + salt) % num_buckets,
                settled=True,
            )

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(bucket["records"].combine_chunks())
        records = data.view(OCCURRENCE_DTYPE)
        is_resolved = np.repeat(
            bucket["settled"].to_numpy(), np.diff(offsets) // OCCURRENCE_DTYPE.itemsize
        )
        unresolved, first = _group_by_fingerprint(records.compress(~is_resolved))
        duplicates = np.concatenate(
            [
                records.compress(is_resolved),
                unresolved.compress(rule(unresolved, first)[0]),
            ]
        )
        columns = {name: duplicates[name] for name in (*KEY_COLUMNS, "position")}
        return pa.table(
            columns | {"fingerprint": duplicates["fingerprint"].astype(np.int64)}
        )

    # Sort so a retried task produces the same chunks; otherwise buckets could mix inconsistent map-side results.
    packed = texts.sortWithinPartitions(KEY_COLUMNS).mapInArrow(
        partition_occurrences, "bucket long, settled boolean, records binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        resolve_bucket, "key_id long, key_hash long, position int, fingerprint long"
    )


def _group_by_fingerprint(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    records = records.take(np.argsort(records["fingerprint"]))
    first = run_starts(records["fingerprint"])
    if (run_starts(records["check"]) & ~first).any():
        records = records.take(np.lexsort((records["check"], records["fingerprint"])))
    return records, first | run_starts(records["check"])


def _pack_by_bucket(
    records: np.ndarray, bucket_ids: np.ndarray, *, settled: bool
) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same bucket id into one row."""
    starts = np.flatnonzero(run_starts(bucket_ids))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "settled": np.full(len(starts), settled),
            "records": pack_records(records, np.append(starts, len(records))),
        }
    )
