"""Hashing the tokens of a bounded block of texts, and windows of those tokens, inside a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20

# Arbitrary odd numbers, which therefore have an inverse modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF93)

# The code points of Kana and Han, which are written without spaces: each character is a term.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF))


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts, each of at most ``size`` bytes plus one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, end)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty :func:`blocks` of their column ``text``."""
    for batch in batches:
        if batch.num_rows:
            yield from (batch[rows] for rows in iter_block_slices(batch["text"], size))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return texts as bytes, whose ``split`` and ``lower`` know only ASCII; a null is empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def hash_tokens(tokens: Sequence[str | bytes]) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


class TokenBlock:
    """The hashed tokens of one or more texts, laid end to end.

    For each token, ``row`` is the index of its text, ``position`` its index in that text, and
    ``remaining`` the number of tokens from it to the end of the text.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray) -> None:
        self.hashes, self.sizes = hashes, sizes
        self.row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.position = (
            np.arange(len(self.row)) - (np.cumsum(sizes) - sizes)[self.row]
        ).astype(np.int32)
        self.remaining = sizes.astype(np.int32)[self.row] - self.position

    @classmethod
    def of_words(cls, texts: pa.Array) -> TokenBlock:
        """Take as tokens the runs of anything but ASCII white space, exactly as they are written."""
        hashed = [hash_tokens(text.split()) for text in to_utf8_bytes(texts)]
        return cls(np.concatenate(hashed), np.array([len(tokens) for tokens in hashed]))

    @classmethod
    def of_terms(cls, texts: pa.Array) -> TokenBlock:
        """Take as tokens the runs of letters and digits, without regard to case or Unicode form."""
        folded = [
            unicodedata.normalize("NFKC", text or "").casefold()
            for text in texts.to_pylist()
        ]
        codes = np.frombuffer(" ".join(["", *folded, ""]).encode("utf-32-le"), "<u4")
        in_token = np.strings.isalnum(codes.view("<U1"))
        can_join = in_token.copy()
        for first, last in _UNSPACED_SCRIPT_RANGES:
            can_join &= (codes < first) | (codes > last)
        is_border = ~(can_join[:-1] & can_join[1:])
        starts, ends = (
            np.flatnonzero(is_border & side) + 1
            for side in (in_token[1:], in_token[:-1])
        )

        hashes = RollingHash(codes, HASH_BASES[1]).windows(starts, ends - starts)
        text_ends = np.cumsum([len(text) + 1 for text in folded])
        return cls(
            hashes ^ (hashes >> 29),
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )


class RollingHash:
    """Karp-Rabin hashes of any windows of a token sequence, each from two prefix sums modulo 2**64."""

    def __init__(self, tokens: np.ndarray, base: int = HASH_BASES[0]) -> None:
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self._powers(base, len(tokens)), out=self._sums[1:])
        self._unshift = self._powers(pow(base, -1, 1 << 64), len(tokens))

    def windows(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hash of the ``length`` tokens from each start; each may have a length of its own."""
        return (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))
