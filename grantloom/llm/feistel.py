"""A keyed pseudorandom permutation over an integer range of any size.

Uses a balanced Feistel network with cycle walking, following Black and Rogaway, "Ciphers with
Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

_ROUNDS = range(10)


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``key``, ``tweak`` and ``size``."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._half_bytes = (self._half_bits + 7) // 8
        self._mask = (1 << self._half_bits) - 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}/{size:x}/".encode()
        )

    def shift(self, value: int, steps: int) -> int:
        """Return the value ``steps`` positions after ``value`` in the permuted order, wrapping around.

        Unlike plain encryption, a single step never maps a value to itself.
        """
        position = self._walk(value, _ROUNDS)
        return self._walk((position + steps) % self._size, _ROUNDS[::-1])

    def _walk(self, value: int, rounds: Sequence[int]) -> int:
        """Apply the network until the result is in range (cycle walking). Reversing ``rounds`` gives the inverse."""
        while True:
            left = value >> self._half_bits
            right = value & self._mask
            for round_index in rounds:
                left, right = right, left ^ self._scramble(round_index, right)
            value = right << self._half_bits | left
            if value < self._size:
                return value

    def _scramble(self, round_index: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(
            bytes([round_index]) + half_block.to_bytes(self._half_bytes, "big")
        )
        return int.from_bytes(hasher.digest(self._half_bytes), "big") & self._mask
