"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

Distinct fingerprints are grouped into tiles by popcount, and pairs of tiles are compared exactly using
XOR and bit counts. The difference in popcount is a lower bound on Hamming distance, so tile pairs
whose popcounts differ by more than the radius are pruned.

Comparing all remaining tile pairs would be quadratic in corpus size, so a large corpus is first split
into shards of bounded size, such that any two fingerprints within the radius share at least one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_selected_documents,
    select_with_key,
    flatten_doc,
    join_results,
)
from grantloom.llm.joins import skew_join
from grantloom.llm.tokens import iter_block_slices, to_utf8_bytes
from grantloom.operators.graph import connected_components
from grantloom.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TILE_SIZE = 4096
SHARD_SIZE = 65536

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_COMPARISON_BATCH_SIZE = 1 << 17
_EDGE_BATCH_SIZE = 1 << 20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words``
    words is treated as a single shingle. A null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words)
            for block in iter_block_slices(texts)
            for text in to_utf8_bytes(texts[block])
        ]
        return pa.array(values, pa.int64())

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's key columns, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is
    the minimum ``doc_id`` in the connected component. Texts without words form a regular group. Rows with
    a null id add no edges and get a null ``component_id``. Duplicate rows are preserved, texts are never
    truncated, and empty input returns no rows.
    ``tile_size`` and ``shard_size`` bound the work per task and do not affect the result.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be between 0 and 31 bits")
    fingerprinted = materialize(
        select_with_key(docs, simhash("text", shingle_words).alias("fingerprint"))
    )
    nodes = (
        fingerprinted.where("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = materialize(nodes)
    edges = find_hamming_edges(
        nodes, radius=radius, tile_size=tile_size, shard_size=shard_size
    )
    groups = nodes.join(connected_components(edges, "node", "partner"), "node", "left")
    groups = materialize(
        groups.selectExpr("fingerprint", "coalesce(component, node) AS least")
    )
    members = skew_join(fingerprinted, groups, ["fingerprint"], "left")
    return members.selectExpr(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "IF(doc_id IS NULL, NULL, least) AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one unmodified row with the minimum id from each group found by :func:`find_near_duplicate_groups`.

    Rows with a null id belong to no group and are deduplicated by exact text.
    Only the rows to drop, usually a minority, are looked up, which avoids shuffling most texts.
    """
    keys = (
        find_near_duplicate_groups(docs, **options)
        .groupBy(*DOC_KEY_COLUMNS, "component_id")
        .agg(F.count("*").alias("n_rows"))
    )
    doc_window = Window.partitionBy(
        "doc_id", F.when(F.isnull("doc_id"), F.col("variant"))
    )
    min_variant = F.min(F.expr("IF(doc_id <=> component_id, variant, NULL)")).over(
        doc_window
    )
    keys = keys.select(
        *DOC_KEY_COLUMNS,
        "n_rows",
        F.col("variant").eqNullSafe(min_variant).alias("is_head"),
    )
    duplicate_keys = materialize(keys.where("NOT is_head OR n_rows > 1"))
    unique_docs = flatten_doc(
        join_results(docs, duplicate_keys.select(*DOC_KEY_COLUMNS), "left_anti")
    )
    canonical_keys = duplicate_keys.where("is_head")
    return (
        unique_docs
        if canonical_keys.isEmpty()
        else unique_docs.unionByName(
            flatten_doc(join_selected_documents(docs, canonical_keys))
        )
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    *,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges connecting nodes within ``radius``, given materialized ``node`` rows with distinct ``fingerprint`` values.

    The edges (``node``, ``partner``) for each tile pair are a spanning forest of its matching pairs. This
    preserves connectivity while limiting the edge count to the number of members in the two tiles.
    """
    masks = build_shard_masks(fingerprints.count(), radius, shard_size)
    shard_keys = [
        F.xxhash64(F.lit(index), F.col("fingerprint").bitwiseAND(mask))
        for index, mask in enumerate(masks)
    ]
    sharded = fingerprints.select(
        "fingerprint",
        "node",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*shard_keys)).alias("shard"),
    )
    tile_counts = sharded.groupBy("shard", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tile_counts = materialize(tile_counts)
    tile_id = F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile")
    tiles = skew_join(sharded, tile_counts, ["shard", "ones"]).groupBy(
        "shard", "ones", tile_id
    )
    tiles = materialize(
        tiles.agg(F.expr("collect_list(struct(fingerprint, node)) AS members"))
    )

    right_tiles = tiles.toDF("shard", "other_ones", "other_tile", "others")
    pairs = _find_candidate_tile_pairs(tile_counts, radius).join(
        tiles, ["shard", "ones", "tile"]
    )
    pairs = pairs.join(right_tiles, ["shard", "other_ones", "other_tile"])

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["members"], batch["others"]):
                yield _find_tile_edges(left_tile.values, right_tile.values, radius)

    return pairs.select("members", "others").mapInArrow(
        compare_tiles, "node long, partner long"
    )


def build_shard_masks(n_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    The bits are split into blocks. By the pigeonhole principle, at most ``radius`` blocks can differ. Each mask
    covers one possible combination of matching blocks, using just enough of their bits to meet ``shard_size``.
    """
    required_bits = math.ceil(math.log2(max(n_fingerprints / shard_size, 1)))
    for n_matching in count(1):
        n_blocks = radius + n_matching
        if n_blocks > 64 or math.comb(n_blocks, n_matching) >= 1 << required_bits:
            return [0]
        block_width, bits_used = 64 // n_blocks, math.ceil(required_bits / n_matching)
        if bits_used <= block_width:
            block_masks = [
                ((1 << bits_used) - 1) << (block_width * block)
                for block in range(n_blocks)
            ]
            masks = np.array(
                [
                    sum(combination)
                    for combination in combinations(block_masks, n_matching)
                ],
                np.uint64,
            )
            return masks.view(np.int64).tolist()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _find_candidate_tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Return the unique pairs of tiles in the same shard whose popcounts differ by at most ``radius``."""
    tile_keys = tile_counts.selectExpr(
        "shard", "ones", "explode(sequence(0L, n_tiles - 1)) AS tile"
    )
    probe_keys = tile_keys.withColumn(
        "other_ones", F.explode(F.sequence("ones", F.col("ones") + radius))
    )
    pairs = probe_keys.join(
        tile_keys.toDF("shard", "other_ones", "other_tile"), ["shard", "other_ones"]
    )
    return pairs.where("ones < other_ones OR tile <= other_tile")


def _find_tile_edges(
    left_tile: pa.StructArray, right_tile: pa.StructArray, radius: int
) -> pa.RecordBatch:
    left, right = (
        tile.field("fingerprint").to_numpy().view(np.uint64)
        for tile in (left_tile, right_tile)
    )
    nodes = np.concatenate(
        [tile.field("node").to_numpy() for tile in (left_tile, right_tile)]
    )
    roots = np.arange(len(nodes))
    batch_size = max(_COMPARISON_BATCH_SIZE // len(right), 1)
    matches: list[np.ndarray] = []
    for start in range(0, len(left), batch_size):
        distances = np.bitwise_count(left[start : start + batch_size, None] ^ right)
        matches.append(np.flatnonzero(distances <= radius) + start * len(right))
        if start + batch_size >= len(left) or sum(map(len, matches)) > _EDGE_BATCH_SIZE:
            left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
            roots = _union_components(roots, left_indices, right_indices + len(left))
            matches = []
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "partner": nodes[roots][is_non_root]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges (``src``, ``dst``). ``roots`` maps each index to the minimum index in its component."""
    while np.any(roots[src] != roots[dst]):
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots
