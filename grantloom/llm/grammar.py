"""Vectorized Re-Pair grammar construction for a bounded block of texts within a single task."""

from __future__ import annotations

import numpy as np

# Process pairs in frequency tiers separated by this ratio, so that each pass skips most of a long text.
_TIER_RATIO = 4


class Grammar:
    """A grammar of binary rules that derives a symbol sequence, with the position of every rule application.

    *Gap* ``g`` is the boundary between symbols ``g - 1`` and ``g``. Applying a rule closes one gap, so the
    derivation tree is indexed by gap: ``rule[g]`` is the nonterminal that splits at that gap, or -1, and it
    derives the symbols from ``start[g]`` up to ``end[g]``. For an open gap, ``start`` and ``end`` span its
    two adjacent symbols, which makes the start rule a doubly linked list.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        gaps = np.arange(len(symbols) + 1)
        self.start, self.end = gaps - 1, gaps + 1
        self.rule = np.full(len(gaps), -1)
        self._symbol = symbols.astype(np.int64)
        self._n_symbols = int(symbols.max(initial=0)) + 1
        self._lots = np.random.default_rng(0)

    def pairs(self, gaps: np.ndarray) -> np.ndarray:
        """Return a dense, zero-based id for the symbol pair at each of the open ``gaps``."""
        pair_codes = (
            self._symbol[self.start[gaps]] * self._n_symbols + self._symbol[gaps]
        )
        return np.unique(pair_codes, return_inverse=True)[1]

    def re_pair(self, gaps: np.ndarray) -> None:
        """Repeatedly replace the most frequent pair at ``gaps`` with a new nonterminal until no pair occurs twice.

        Each pass replaces every pair that outranks all the pairs it overlaps. Sequential Re-Pair would also
        leave such a pair intact until it is replaced, so the resulting rules are the same. Ties are broken
        randomly, which keeps the derivation tree of a repeated passage shallow.
        """
        min_count = int(np.bincount(self.pairs(gaps)).max(initial=0))
        while min_count:
            min_count = min_count // _TIER_RATIO if min_count >= 3 * _TIER_RATIO else 0
            pending_gaps = gaps
            while len(pending_gaps):
                pending_gaps = self._replace_leading_pairs(
                    pending_gaps, max(min_count, 2)
                )
            gaps = gaps[self.rule[gaps] < 0]

    def fold(self, gaps: np.ndarray) -> None:
        """Close the remaining open ``gaps``, merging each contiguous run of the start rule into a balanced tree."""
        while len(gaps := gaps[self.rule[gaps] < 0]):
            selected_gaps = gaps[_select_alternating(self._touch(gaps))]
            self._close(selected_gaps, self.pairs(selected_gaps))

    def _replace_leading_pairs(self, gaps: np.ndarray, min_count: int) -> np.ndarray:
        """Run one replacement pass over pairs occurring at least ``min_count`` times, and return the deferred gaps."""
        pair_ids = self.pairs(gaps)
        overlaps_next = self._touch(gaps)
        # In a run of identical symbols, adjacent pairs overlap, so only every other one is counted.
        is_counted = _select_alternating(
            overlaps_next & (pair_ids[:-1] == pair_ids[1:])
        )
        counts = np.bincount(pair_ids[is_counted])
        ranks = counts * len(counts) + self._lots.permutation(len(counts))

        is_replaceable = counts >= min_count
        is_candidate = is_replaceable[pair_ids]
        left = pair_ids[:-1][overlaps_next]
        right = pair_ids[1:][overlaps_next]
        is_replaceable[left[ranks[left] < ranks[right]]] = False
        is_replaceable[right[ranks[right] < ranks[left]]] = False
        is_selected = is_counted & is_replaceable[pair_ids]
        self._close(
            gaps[is_selected], (np.cumsum(is_replaceable) - 1)[pair_ids[is_selected]]
        )
        return gaps[is_candidate & ~is_selected]

    def _touch(self, gaps: np.ndarray) -> np.ndarray:
        """Return, for each gap except the last, whether its pair overlaps the next gap's pair."""
        return self.end[gaps[:-1]] == gaps[1:]

    def _close(self, gaps: np.ndarray, new_rules: np.ndarray) -> None:
        starts, ends = self.start[gaps], self.end[gaps]
        self.rule[gaps] = self._symbol[starts] = self._n_symbols + new_rules
        self.end[starts], self.start[ends] = ends, starts
        self._n_symbols += int(new_rules.max(initial=-1)) + 1


def _select_alternating(linked_to_next: np.ndarray) -> np.ndarray:
    """Return a mask selecting every other item in each run of linked items, starting with the first."""
    index = np.arange(len(linked_to_next) + 1)
    run_start = np.maximum.accumulate(
        np.where(np.append(False, linked_to_next), 0, index)
    )
    return (index - run_start) % 2 == 0
