"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time: little enough for the working arrays to stay in the processor's cache.
SLICE_BYTES = 1 << 19

SPANS_TYPE = "array<struct<start: long, end: long>>"

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about ``max_bytes`` of ``text``."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        )


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``sizes`` exceed ``limit`` by one row at most."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(run_starts(before // limit)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... afresh in each of the consecutive groups of these sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at each of ``size`` positions that lies in one of the half-open ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that delimit each. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the records between each two bounds, as one binary value."""
    width = records.itemsize * math.prod(records.shape[1:])
    return binary_array(
        np.ascontiguousarray(records).reshape(-1).view(np.uint8), bounds * width
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and the row of each. A null list is empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), counts)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mask_to_spans(marked: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each text between ``bounds``, its maximal runs of marked positions as half-open ``SPANS``."""
    breaks = np.diff(marked, prepend=False, append=False)
    breaks[bounds] = True
    edges = np.flatnonzero(breaks)
    inside = marked[edges[:-1]]
    starts = edges[:-1][inside]
    ends = edges[1:][inside]
    offsets = np.searchsorted(starts, bounds)
    origins = np.repeat(bounds[:-1], np.diff(offsets))
    return list_array(
        pa.StructArray.from_arrays(
            [starts - origins, ends - origins], ["start", "end"]
        ),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the integer made of the eight bytes that start there; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty range of bytes, taken eight bytes at a time."""
    lengths = ends - starts
    eight = sliding_uint64(data)
    hashes = (
        mix64(eight[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        further = (lengths[longer] - 1) // 8
        owner = np.repeat(longer, further)
        skip = 8 * indices_within_groups(further) + 8
        parts = (
            eight[starts[owner] + skip]
            & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skip, 8)]
        )
        hashes[longer] += np.add.reduceat(
            mix64(parts ^ mix64(skip.astype(np.uint64))),
            counts_to_offsets(further)[:-1],
        )
    return mix64(hashes)


class Words(NamedTuple):
    """The words of several texts, end to end.

    Attributes:
        data: the bytes in which ``starts`` and ``ends`` delimit each word.
        bounds: text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text, and the position in it, of every run of ``width`` words."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), indices_within_groups(counts)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, lane: int = 0
) -> np.ndarray:
    """A polynomial hash of the ``width`` word hashes from each of ``starts`` on. Lanes use different bases."""
    base = mix64(np.array([lane + 1], np.uint64) * HASH_MULTIPLIER) | np.uint64(1)
    result = hashes.take(starts)
    for step in range(1, width):
        result *= base
        result += hashes[step:].take(starts)
    return result


def split_words(texts: pa.Array) -> Words:
    """Words are the runs of anything but ASCII white space."""
    data, offsets = _flatten_with_spaces(texts)
    return _words_from_mask(data, offsets, ~is_space(data))


def split_terms(texts: pa.Array) -> Words:
    """Terms are words in lower case, split at punctuation too. The texts must be valid UTF-8."""
    data, offsets = _flatten_with_spaces(pc.utf8_lower(texts))
    inside = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # The blocks U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F hold the common other signs and spaces.
    leads = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE2) < 2))
    block = data[leads].astype(np.int32) << 8 | data[leads + 1]
    for width, signs in (
        (2, leads[block >> 8 == 0xC2]),
        (3, leads[np.isin(block, (0xE280, 0xE281, 0xE380))]),
    ):
        inside[signs[:, None] + np.arange(width)] = False
    return _words_from_mask(data, offsets, inside)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def _flatten_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text followed by a space, so that no word runs into the next text."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> Words:
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
