"""Near-duplicate detection within a small set of texts, using banded alignment of their shingles.

The similarity of two sequences is the fraction of matching columns in their best insertion/deletion alignment.
With ``c`` matches between ``n`` and ``m`` shingles, that is ``c / (n + m - c)``: the Jaccard similarity,
restricted to shingles that appear in the same order in both sequences.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from monthfold.llm.order_minhash import hash_with_occurrence_index
from monthfold.llm.words import counts_to_offsets

INITIAL_BAND_RADIUS = 16
_MAX_CELLS_PER_BATCH = 1 << 22


def min_required_matches(
    size: int | np.ndarray, other_size: int | np.ndarray, threshold: float
) -> np.ndarray:
    """Return the minimum match count that reaches ``threshold``. The epsilon stops float error from adding one."""
    return np.ceil(threshold * (size + other_size) / (1 + threshold) - 1e-7).astype(
        np.int64
    )


def count_banded_matches(first: np.ndarray, second: np.ndarray, radius: int) -> int:
    """Return the maximum match count of any alignment within ``radius`` diagonals of the direct path.

    Each row of the band is stored as one integer and updated with the bit-parallel longest common subsequence
    (LCS) recurrence. Zero bits mark the columns where the match count increases.
    """
    rows, columns = sorted((first, second), key=len)
    width = len(columns) - len(rows) + 2 * radius + 1
    bands = sliding_window_view(np.pad(columns, radius), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(columns), bool), radius), width)
    high_bit = 1 << width
    batch_size = max(_MAX_CELLS_PER_BATCH // width, 1)
    state, shifted_out_matches = high_bit - 1, 0
    for start in range(0, len(rows), batch_size):
        block = slice(start, start + batch_size)
        for match_mask in np.packbits(
            (bands[block] == rows[block, None]) & in_bounds[block],
            axis=1,
            bitorder="little",
        ):
            match_bits = state & int.from_bytes(match_mask.tobytes(), "little")
            state = (state + match_bits) | (state - match_bits) | high_bit
            shifted_out_matches += 1 - (state & 1)
            state >>= 1
    return shifted_out_matches + width - state.bit_count()


def has_alignment(first: np.ndarray, second: np.ndarray, min_matches: int) -> bool:
    """Check whether an alignment reaches ``min_matches``, widening the band only as far as one could deviate."""
    max_radius = min(len(first), len(second)) - min_matches
    radius = INITIAL_BAND_RADIUS
    while radius < max_radius:
        if count_banded_matches(first, second, radius) >= min_matches:
            return True
        radius *= 8
    return (
        max_radius >= 0
        and count_banded_matches(first, second, max_radius) >= min_matches
    )


def cluster_similar_sequences(
    sequences: Sequence[np.ndarray], is_linked: np.ndarray, threshold: float
) -> np.ndarray:
    """Cluster non-empty sequences transitively by similarity and return the lowest index in each one's cluster.

    Sequences flagged in ``is_linked`` are already known to share a cluster. A pair is aligned only if it spans two
    clusters and shares enough shingles, so a set of near duplicates costs one alignment per member.
    """
    sizes = np.array([len(sequence) for sequence in sequences])
    offsets = counts_to_offsets(sizes)
    hashes = np.concatenate(
        [hash_with_occurrence_index(sequence) for sequence in sequences]
    )
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )

    def count_per_sequence(shingle_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(shingle_mask[shingle_ids], offsets[:-1], dtype=np.int64)

    shared_counts = count_per_sequence(doc_freqs > 1)
    is_candidate = shared_counts >= min_required_matches(
        sizes, shared_counts, threshold
    )
    roots = np.arange(len(sequences))
    # One cluster (the anchor's) can skip probing, because every candidate outside it probes its members.
    anchor = int(is_linked.argmax()) if is_linked.any() else None
    roots[is_linked] = anchor or 0
    for probe in np.flatnonzero(is_candidate):
        if anchor is not None and roots[probe] == roots[anchor]:
            continue
        is_candidate[probe] = False
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        min_matches = min_required_matches(sizes[probe], sizes, threshold)
        for candidate in np.flatnonzero(
            is_candidate & (count_per_sequence(in_probe) >= min_matches)
        ):
            low, high = sorted((roots[probe], roots[candidate]))
            if low != high and has_alignment(
                sequences[probe], sequences[candidate], int(min_matches[candidate])
            ):
                roots[roots == high] = low
                anchor = probe if anchor is None else anchor
    return roots
