"""Order MinHash sketches (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

A text is a sequence of shingles, each labelled with its occurrence index. Each sketch entry selects the few
labelled shingles that rank lowest under a random permutation and lists them in text order. Two texts agree
on an entry only if they share those shingles, with the same occurrence indices and in the same order.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthfold.llm.words import (
    HASH_MULTIPLIER,
    list_array,
    mix64,
    counts_to_offsets,
    run_starts,
    split_words,
    slice_by_text_bytes,
    hash_windows,
)

SKETCH_SCHEMA = "doc_id long, key_id long, key_hash long, wording binary, size long, sketch array<long>"
_MAX_RANKS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketch configuration.

    Attributes:
        shingle_words: number of words per shingle. Text is lowercased and split on ASCII whitespace.
        entries: number of entries per sketch.
        draws: number of shingles sampled per entry.
        miss_rate: acceptable probability that two texts exactly at the threshold are not compared.
    """

    shingle_words: int = 5
    entries: int = 64
    draws: int = 2
    miss_rate: float = 1e-6

    def min_agreement(self, threshold: float) -> int:
        """Return the minimum number of entries two texts at this similarity share, allowing for ``miss_rate``."""
        match_prob = threshold**self.draws
        n = self.entries
        binomial_pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n)
        )
        return max(
            sum(cdf <= self.miss_rate for cdf in itertools.accumulate(binomial_pmf)), 1
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in text order."""
        return [shingles for _, shingles in self._words_and_shingles(texts)]

    def sketch_rows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with a digest of its words, its shingle count and its sketch.

        A text with fewer than ``draws`` shingles gets an empty sketch.
        """
        seeds = mix64(np.arange(1, self.entries + 1, dtype=np.uint64) * HASH_MULTIPLIER)
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        for batch in slice_by_text_bytes(batches):
            words, shingles = zip(*self._words_and_shingles(batch["text"]))
            sizes = np.array([len(sequence) for sequence in shingles])
            samples = [
                self._draw(sequence, multipliers)
                for sequence in shingles
                if len(sequence) >= self.draws
            ]
            entries = np.tile(seeds, len(samples))
            for column in np.concatenate(
                [np.empty((0, self.draws), np.uint64), *samples]
            ).T:
                entries = mix64(entries + column)
            columns = {
                "wording": [
                    hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                    for hashes in words
                ],
                "size": sizes,
                "sketch": list_array(
                    entries.view(np.int64),
                    counts_to_offsets((sizes >= self.draws) * self.entries),
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "key_id", "key_hash")}
                | columns
            )

    def label_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each text into one (``node``, ``label``) row per labelled shingle."""
        for batch in slice_by_text_bytes(batches):
            labels = [
                hash_with_occurrence_index(sequence)
                for sequence in self.shingles(batch["text"])
            ]
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(node_labels) for node_labels in labels]
            )
            yield pa.record_batch(
                {"node": nodes, "label": np.concatenate(labels).view(np.int64)}
            )

    def _words_and_shingles(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = split_words(pc.utf8_lower(texts))
        hashes = words.hashes()
        overlap = self.shingle_words - 1
        shingles = hash_windows(
            hashes, np.arange(len(hashes) - overlap), self.shingle_words
        )
        for start, end in itertools.pairwise(words.bounds.tolist()):
            yield hashes[start:end], shingles[start : max(end - overlap, start)]

    def _draw(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the lowest-ranked shingles under each multiplier's permutation, in text order."""
        labels = hash_with_occurrence_index(shingles).astype(np.uint32)
        positions = np.empty((self.entries, self.draws), np.int64)
        step = max(_MAX_RANKS_PER_BATCH // len(labels), 1)
        for start in range(0, self.entries, step):
            ranks = multipliers[start : start + step, None] * labels
            for draw in range(self.draws):
                positions[start : start + step, draw] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
        positions.sort(axis=1)
        return shingles[positions]


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so repeated shingles get distinct hashes."""
    if run_starts(np.sort(shingles)).all():
        return mix64(shingles)
    order = np.argsort(shingles, kind="stable")
    ranks = np.arange(len(shingles))
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = ranks - np.maximum.accumulate(
        ranks * run_starts(shingles[order])
    )
    return mix64(shingles + occurrence_indices * HASH_MULTIPLIER)
