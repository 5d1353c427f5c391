"""Greedy string tiling for finding the token runs that two texts share.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from grantloom.llm.tokens import RollingHash


class Tile(NamedTuple):
    """A run of tokens that the two texts share."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and hashes of the windows that contain no marked tokens."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts.tolist(), self._rolling.windows(starts, length).tolist()

    def is_still_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. Earlier tiles are never shorter, so checking its endpoints is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, until none is at least ``min_match`` long.

    Each token belongs to at most one tile, and tiles may appear in any order in either text. Ties in
    length are broken by the earliest start in the item, then by the earliest start in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles: list[Tile] = []
    max_length = min(len(item_tokens), len(doc_tokens))
    while (
        length := _find_longest_match(item, doc, min_match, max_length)
    ) >= min_match:
        tiles += _mark_matches(item, doc, length)
        max_length = length - 1
    return tiles


def _find_longest_match(
    item: _TokenSequence, doc: _TokenSequence, low: int, high: int
) -> int:
    """Find the longest match length by binary search, so repetitive texts cost no more than others."""
    while low <= high:
        length = (low + high) // 2
        if set(item.free_windows(length)[1]).isdisjoint(doc.free_windows(length)[1]):
            high = length - 1
        else:
            low = length + 1
    return high


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    doc_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(*doc.free_windows(length)):
        doc_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(*item.free_windows(length)):
        candidates = doc_starts_by_hash.get(window_hash)
        while candidates and item.is_still_free(start, length):
            doc_start = candidates.popleft()
            item_slice = slice(start, start + length)
            doc_slice = slice(doc_start, doc_start + length)
            if doc.is_still_free(doc_start, length) and np.array_equal(
                item.tokens[item_slice], doc.tokens[doc_slice]
            ):
                item.marked[item_slice] = doc.marked[doc_slice] = True
                tiles.append(Tile(start, doc_start, length))
    return tiles
