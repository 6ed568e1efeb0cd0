"""Sorting, front coding and merging of byte-string runs, using longest common prefixes (LCPs) to skip comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def sort_strings(
    strings: np.ndarray, lengths: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within groups, truncating each row to its length.

    Returns the sort order and, in that order, each row's LCP length with the previous row in its group.
    """
    count, width = strings.shape
    padded = np.zeros((count, width + 1), np.uint8)
    padded[:, :width] = strings * (np.arange(width) < lengths[:, None])
    order = np.lexsort((lengths, padded.view(f"S{width + 1}").ravel(), group_ids))
    padded = padded[order]
    lengths = lengths[order]
    group_ids = group_ids[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, width] = True
    lcp = np.zeros(count, np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    ) * (group_ids[1:] == group_ids[:-1])
    return order, lcp


def front_code(strings: np.ndarray, lengths: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Front-code sorted strings by dropping the ``lcp`` bytes that each shares with its predecessor."""
    columns = np.arange(strings.shape[1])
    return strings[(columns >= lcp[:, None]) & (columns < lengths[:, None])]


def iter_run_entries(
    tails: bytes, lengths: np.ndarray, lcp: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield the shared prefix length and remaining bytes of each entry in a front-coded run."""
    end = 0
    for length, prefix_length in zip(lengths.tolist(), lcp.tolist()):
        start, end = end, end + length - prefix_length
        yield prefix_length, tails[start:end]


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs of non-empty strings using an LCP-aware loser tree.

    Each node stores the loser of its comparison and that string's LCP with the winner. Along the path of the
    last emitted string, all LCPs are relative to that string, as is the front coding of its successor. The
    longer LCP therefore wins immediately, and only ties require comparing bytes, starting after the prefix.

    Returns the merged order, as indices into the concatenated runs, and each string's LCP length with its
    predecessor.
    """
    num_leaves = 1 << (len(runs) - 1).bit_length()
    readers = [iter(run) for run in runs] + [iter(())] * (num_leaves - len(runs))
    # Start each run with an empty sentinel, so any initial tournament is valid. An exhausted run has an LCP of -1.
    heads = [b""] * num_leaves
    losers = [
        ((2 * node + 1) << (num_leaves.bit_length() - node.bit_length() - 1))
        - num_leaves
        for node in range(num_leaves)
    ]
    loser_lcps = [0] * num_leaves
    winner = 0
    lcp = 0
    source_runs = []
    merged_lcps = []
    while lcp >= 0:
        source_runs.append(winner)
        merged_lcps.append(lcp)
        lcp, tail = next(readers[winner], (-1, b""))
        heads[winner] = heads[winner][:lcp] + tail
        node = (winner + num_leaves) >> 1
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                winner, lcp, losers[node], loser_lcps[node] = (
                    losers[node],
                    node_lcp,
                    winner,
                    lcp,
                )
            elif node_lcp == lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                loser_lcps[node] = mismatch = _find_first_mismatch(
                    winner_head, loser_head, lcp
                )
                if (
                    loser_head[mismatch : mismatch + 1]
                    < winner_head[mismatch : mismatch + 1]
                ):
                    winner, losers[node] = losers[node], winner
            node >>= 1
    order = np.empty(len(source_runs) - num_leaves, np.int64)
    order[np.argsort(source_runs[num_leaves:], kind="stable")] = np.arange(len(order))
    return order, np.array(merged_lcps[num_leaves:], np.int64)


def _find_first_mismatch(left: bytes, right: bytes, start: int) -> int:
    end = min(len(left), len(right))
    difference = int.from_bytes(left[start:end], "big") ^ int.from_bytes(
        right[start:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8
