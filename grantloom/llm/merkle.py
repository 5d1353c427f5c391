"""Merkle tree document fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The leaves are paragraphs, each defined as a line plus any blank lines after it. A section ends at a blank
line or before a Markdown heading. Content-defined chunking on the paragraph digest also ends a section
about every eighth paragraph, so unstructured text still gets subtrees and an insertion leaves other
sections unchanged. Each paragraph also stores sentence digests to locate edits within it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantloom.llm.tokens import iter_block_slices

_PARAGRAPH_PATTERN = re.compile(r"(?!\Z)([^\r\n]*)((?:\s*[\r\n])?)")
_SENTENCE_PATTERN = re.compile(r"(?=\S)(?:[^.!?。！？]++|[.!?](?!\s))*+.?")
_HEADING_PATTERN = re.compile(r"#{1,6}\s")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16
_TREE_BATCH_SIZE = 256

_HASHED_SPAN_TYPE = pa.struct(
    [("digest", pa.binary()), ("start", pa.int32()), ("end", pa.int32())]
)
_LEAF_TYPE = pa.struct([*_HASHED_SPAN_TYPE, ("sentences", pa.list_(_HASHED_SPAN_TYPE))])
_SECTION_TYPE = pa.struct(
    [("digest", pa.binary()), ("paragraphs", pa.list_(_LEAF_TYPE))]
)
_TREE_TYPE = pa.struct([("root", pa.string()), ("sections", pa.list_(_SECTION_TYPE))])
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_DIFF_TYPE = pa.struct(
    [
        ("is_equal", pa.bool_()),
        ("likeness", pa.float64()),
        ("removed", _SPANS_TYPE),
        ("added", _SPANS_TYPE),
    ]
)


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text column, treating null as an empty string.

    The tree has a hex ``root`` and ``sections``. Each section has a ``digest`` and ``paragraphs``.
    Paragraphs and their ``sentences`` have a ``digest`` and code point offsets ``start`` (inclusive)
    and ``end`` (exclusive). The root depends on every character, including line breaks.
    """

    @F.arrow_udf(from_arrow_type(_TREE_TYPE))
    def build(texts: pa.Array) -> pa.Array:
        batches = (
            map(_build_tree, texts[block].fill_null("").to_pylist())
            for block in iter_block_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(trees), _TREE_TYPE) for trees in batches]
        )

    return build(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their Merkle trees, descending into the sections and paragraphs that differ.

    The result has ``is_equal``, the spans of sentences ``removed`` from the old text and ``added`` to the
    new one, and ``likeness``: the fraction of sentence characters in both texts that belong to unchanged
    sentences. Moving a sentence or paragraph affects only ``is_equal``, and duplicates are matched one
    to one. Two blank texts have a ``likeness`` of 1. The result is null if either tree is null.
    """

    @F.arrow_udf(from_arrow_type(_DIFF_TYPE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        old_trees, new_trees = old_trees.cast(_TREE_TYPE), new_trees.cast(_TREE_TYPE)
        batches = (
            slice(start, start + _TREE_BATCH_SIZE)
            for start in range(0, len(old_trees), _TREE_BATCH_SIZE)
        )
        return pa.chunked_array(
            [_diff_trees(old_trees[rows], new_trees[rows]) for rows in batches],
            _DIFF_TYPE,
        ).combine_chunks()

    return compare(old, new)


def _hash_node(level: bytes, content: bytes) -> bytes:
    """Hash a node with per-level domain separation, so raw text cannot collide with a list of digests."""
    return hashlib.blake2b(content, digest_size=_DIGEST_BYTES, person=level).digest()


def _build_tree(text: str) -> tuple[str, list[tuple]]:
    sections = list(_hash_sections(text))
    return (
        _hash_node(b"root", b"".join(digest for digest, _ in sections)).hex(),
        sections,
    )


def _hash_sections(text: str) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each section's digest and paragraphs. Paragraph separators are hashed only into the section digest."""
    paragraphs, content = [], []
    for match in _PARAGRAPH_PATTERN.finditer(text):
        digest = _hash_node(b"paragraph", match[1].encode())
        separator = match[2].encode()
        span = match.span(1)
        paragraphs.append((digest, *span, _hash_sentences(text, *span)))
        content += digest, separator, b"\0"
        ends_section = (
            match.end() == len(text)
            or separator.count(b"\n") > 1
            or _HEADING_PATTERN.match(text, match.end())
        )
        if ends_section or digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            yield _hash_node(b"section", b"".join(content)), paragraphs
            paragraphs, content = [], []


def _hash_sentences(text: str, start: int, end: int) -> list[tuple[bytes, int, int]]:
    """Return each sentence's digest and offsets. A short, fast hash suffices as text equality does not rely on it."""
    matches = _SENTENCE_PATTERN.finditer(text, start, end)
    return [
        (xxhash.xxh3_64_digest(match[0]), match.start(), match.end())
        for match in matches
    ]


class _TreeLevel(NamedTuple):
    """One level of a batch of trees, flattened into a single array; ``tree`` holds each node's tree index."""

    nodes: pa.StructArray
    tree: np.ndarray

    def children(self, field_name: str) -> _TreeLevel:
        child_lists = pc.struct_field(self.nodes, field_name)
        return _TreeLevel(
            child_lists.flatten(),
            np.repeat(self.tree, child_lists.value_lengths().fill_null(0).to_numpy()),
        )

    def where(self, wanted: np.ndarray) -> _TreeLevel:
        return _TreeLevel(self.nodes.filter(wanted), self.tree[wanted])

    def characters(self, n_pairs: int) -> np.ndarray:
        """Return the total node length, in characters, for each pair of trees."""
        lengths = pc.subtract(
            self.nodes.field("end"), self.nodes.field("start")
        ).to_numpy()
        return np.bincount(self.tree % n_pairs, lengths, n_pairs)


def _diff_trees(old_trees: pa.StructArray, new_trees: pa.StructArray) -> pa.StructArray:
    """Diff all tree pairs level by level in one vectorized pass. Old trees are indexed before new trees."""
    n_pairs = len(old_trees)
    is_equal = pc.equal(
        pc.struct_field(old_trees, "root"), pc.struct_field(new_trees, "root")
    )
    all_nodes = _TreeLevel(
        pa.concat_arrays([old_trees, new_trees]), np.arange(2 * n_pairs)
    )
    changed = all_nodes.where(
        np.tile(~is_equal.fill_null(True).to_numpy(zero_copy_only=False), 2)
    )
    for field_name in ("sections", "paragraphs", "sentences"):
        all_nodes = all_nodes.children(field_name)
        changed = _find_unmatched_nodes(changed.children(field_name), n_pairs)

    similarity = 1 - changed.characters(n_pairs) / np.maximum(
        all_nodes.characters(n_pairs), 1
    )
    spans = pa.StructArray.from_arrays(
        [changed.nodes.field("start"), changed.nodes.field("end")], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(changed.tree, np.arange(2 * n_pairs + 1)), spans
    )
    columns = [is_equal, pa.array(similarity), spans[:n_pairs], spans[n_pairs:]]
    return pa.StructArray.from_arrays(
        columns, fields=list(_DIFF_TYPE), mask=is_equal.is_null()
    )


def _find_unmatched_nodes(level: _TreeLevel, n_pairs: int) -> _TreeLevel:
    """Return the nodes left unmatched after pairing old and new nodes one to one by digest."""
    digest_ids = (
        pc.dictionary_encode(level.nodes.field("digest"))
        .indices.to_numpy()
        .astype(np.int64)
    )
    side, pair = np.divmod(level.tree, n_pairs)
    keys = (digest_ids * n_pairs + pair) * 2 + side
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    duplicate_rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
    other_side_count = np.searchsorted(keys, keys ^ 1, "right") - np.searchsorted(
        keys, keys ^ 1
    )
    is_unmatched = np.empty(len(keys), bool)
    is_unmatched[order] = duplicate_rank >= other_side_count
    return level.where(is_unmatched)
