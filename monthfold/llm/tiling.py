"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until no run of ``min_match`` tokens remains.

    Tiles never overlap and may appear in any order in the text. Ties in length are broken by the earliest
    position in the pattern, then in the text. ``None`` in the text never matches.
    """
    # Tokens are marked by replacing them with None.
    pattern, text, tiles = list(pattern), list(text), []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        search_length = max(search_length // 2, min_match)
        heap = [
            (-length, i, j)
            for i, j, length in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(heap)
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            match = Tile(i, j, -neg_length)
            unmarked_tiles = list(_split_unmarked_tiles(pattern, text, match))
            if unmarked_tiles == [match]:
                tiles.append(match)
                pattern[i : i + match.length] = text[j : j + match.length] = [
                    None
                ] * match.length
                continue
            for tile in unmarked_tiles:
                if tile.length >= search_length:
                    heapq.heappush(
                        heap, (-tile.length, tile.pattern_start, tile.text_start)
                    )
        if search_length == min_match:
            break
    return tiles


def _rolling_hashes(
    tokens: Sequence[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``width`` unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    hash_value = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _BASE
            + token
            - (tokens[end - width] * base_power if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield end - width + 1, hash_value


def _find_maximal_matches(
    pattern: Sequence[int | None], text: Sequence[int | None], width: int
) -> Iterator[Tile]:
    def tokens_match(i: int, j: int) -> bool:
        in_range = 0 <= i < len(pattern) and 0 <= j < len(text)
        return in_range and pattern[i] is not None and pattern[i] == text[j]

    starts_by_hash = defaultdict(list)
    for i, hash_value in _rolling_hashes(pattern, width):
        starts_by_hash[hash_value].append(i)
    for j, hash_value in _rolling_hashes(text, width) if starts_by_hash else ():
        for i in starts_by_hash.get(hash_value, ()):
            if not tokens_match(i - 1, j - 1):
                length = next(
                    offset
                    for offset in itertools.count()
                    if not tokens_match(i + offset, j + offset)
                )
                if length >= width:
                    yield Tile(i, j, length)


def _split_unmarked_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], match: Tile
) -> Iterator[Tile]:
    i, j, length = match
    pairs = zip(pattern[i : i + length], text[j : j + length])
    for is_unmarked, run in itertools.groupby(None not in pair for pair in pairs):
        run_length = sum(1 for _ in run)
        if is_unmarked:
            yield Tile(i, j, run_length)
        i, j = i + run_length, j + run_length
