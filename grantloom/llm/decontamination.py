"""Detect documents contaminated with benchmark test items, even when passages are reordered.

Tokens are case-insensitive alphanumeric runs, and a *seed* is the hash of an n-gram of ``min_match``
tokens. Documents and items are joined on seeds, and candidate pairs that could reach the threshold are
verified by greedy string tiling (:mod:`grantloom.llm.tiling`). The search scans the corpus once, and
emits only the seeds that pass a Bloom filter built from the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_key,
    flatten_doc,
    join_results,
)
from grantloom.llm.joins import null_safe_join, skew_join
from grantloom.llm.tiling import Tile, greedy_string_tiling
from grantloom.llm.tokens import (
    RollingHash,
    TokenBlock,
    iter_block_slices,
    iter_text_blocks,
)
from grantloom.workspace import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Cap the Bloom filter at 32 MB. Each seed sets four bits in one 64-bit word.
_MAX_SIEVE_ADDRESS_BITS = 22
_BLOOM_FILTER_SHIFTS = (0, 6, 12, 18)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` must have ``item_id`` and ``text``. Returns the document key, ``item_id``, ``coverage``
    (the fraction of the item's tokens covered by tiles), ``tiles`` (with zero-based token offsets) and
    ``n_items``. Items with identical tokens are deduplicated and reported under their minimum id:
    ``n_items`` counts those ids, and :func:`map_canonical_item_ids` lists them.

    An item shorter than ``min_match`` tokens matches only if it occurs in full, and a text without tokens
    never matches. Texts are never truncated. Duplicate rows are reported once, null is treated as a
    regular id, and empty input returns no rows.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_deduplicate_items(benchmark, min_match))
    # Safe to collect: there are at most ``min_match`` distinct lengths.
    seed_lengths = [
        row.seed_length for row in items.select("seed_length").distinct().collect()
    ]
    hits = materialize(
        _extract_candidate_seeds(docs, _build_bloom_filter(items), seed_lengths)
    )
    seed_index = materialize(_build_seed_index(items, min_coverage))
    candidates = materialize(_candidates(hits, seed_index, min_coverage))

    pairs = skew_join(candidates, items, ["item"])
    pair_seeds = pairs.select(
        *DOC_KEY_COLUMNS, "item", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    hits_by_pair = null_safe_join(pair_seeds, hits, [*DOC_KEY_COLUMNS, "seed"]).groupBy(
        *DOC_KEY_COLUMNS, "item"
    )
    pairs = null_safe_join(
        pairs,
        hits_by_pair.agg(F.expr("collect_list(struct(seed, position)) AS hits")),
        [*DOC_KEY_COLUMNS, "item"],
    )

    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def compute_tiles(
        tokens: pa.Array, seeds: pa.Array, hit_seeds: pa.Array, hit_positions: pa.Array
    ) -> pa.Array:
        rows = zip(tokens, seeds, hit_seeds, hit_positions)
        tiles = [
            _tile_pair(*(field.values.to_numpy() for field in row)) for row in rows
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
        )

    tiles = compute_tiles("tokens", "seeds", "hits.seed", "hits.position").alias(
        "tiles"
    )
    tiled = materialize(
        pairs.select(
            *DOC_KEY_COLUMNS,
            "item_id",
            "n_items",
            F.size("tokens").alias("size"),
            tiles,
        )
    )
    coverage = F.expr(
        "aggregate(tiles, 0, (total, tile) -> total + tile.length) / size"
    )
    return tiled.where(coverage >= min_coverage).select(
        *DOC_KEY_COLUMNS, "item_id", coverage.alias("coverage"), "tiles", "n_items"
    )


def map_canonical_item_ids(benchmark: DataFrame) -> DataFrame:
    """Map each ``item_id`` that has tokens to ``listed_as``, the canonical id used to report its matches."""
    items = materialize(
        _hash_items(benchmark, MIN_MATCH).select("item_id", "item").distinct()
    )
    canonical_ids = materialize(
        items.groupBy("item").agg(F.min("item_id").alias("listed_as"))
    )
    return skew_join(items, canonical_ids, ["item"]).drop("item")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of matched items (``n_items``) to every document.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties broken by
    the largest id; for a clean document they are null, 0 and null. Columns of the same names are overwritten.
    See :func:`find_benchmark_matches` for ``thresholds`` and edge cases.
    """
    matches = find_benchmark_matches(docs, benchmark, **thresholds).groupBy(
        *DOC_KEY_COLUMNS
    )
    matches = matches.agg(
        F.sum("n_items").alias("n_items"),
        F.expr("max(struct(coverage, item_id, tiles)) AS worst"),
    )
    return flatten_doc(
        join_results(docs, materialize(matches)),
        contaminated=F.isnotnull("n_items"),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("worst.item_id"),
        coverage=F.coalesce("worst.coverage", F.lit(0.0)),
        tiles=F.col("worst.tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, leaving other rows unchanged."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark, **thresholds)
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return flatten_doc(join_results(docs, contaminated_keys, "left_anti"))


def _deduplicate_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return one row per distinct token sequence, with its minimum item id and its id count."""
    items = (
        _hash_items(benchmark, min_match).distinct().groupBy("item", "tokens", "seeds")
    )
    items = items.agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items"))
    return items.withColumn("seed_length", F.least(F.size("tokens"), F.lit(min_match)))


def _hash_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Compute each item's ``tokens``, their hash ``item``, and the seed at each position; short items get one seed."""

    def compute_seeds(tokens: np.ndarray) -> np.ndarray:
        seed_length = min(min_match, len(tokens)) or 1
        return RollingHash(tokens).windows(
            np.arange(len(tokens) - seed_length + 1), seed_length
        )

    @F.arrow_udf("tokens array<long>, seeds array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        blocks = (
            TokenBlock.of_terms(texts[block_slice])
            for block_slice in iter_block_slices(texts)
        )
        tokens = [
            row
            for block in blocks
            for row in np.split(block.hashes, np.cumsum(block.sizes)[:-1])
        ]
        seeds = list(map(compute_seeds, tokens))
        list_arrays = [
            pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
            for rows in (tokens, seeds)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["tokens", "seeds"])

    items = benchmark.select("item_id", hash_texts("text").alias("hashed")).select(
        "item_id", "hashed.*"
    )
    return items.where("size(tokens) > 0").withColumn("item", F.xxhash64("tokens"))


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all benchmark seeds. Exceeding its capacity only raises the false positive rate."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    address_bits = min(seeds.count().bit_length() + 2, _MAX_SIEVE_ADDRESS_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    seeds_by_word = seeds.groupBy(
        F.shiftrightunsigned("seed", 64 - address_bits).alias("cell")
    )
    word_masks = seeds_by_word.agg(F.expr(f"bit_or({mask_sql}) AS mask")).toArrow()
    bloom_filter = np.zeros(1 << address_bits, np.uint64)
    bloom_filter[word_masks["cell"].to_numpy()] = (
        word_masks["mask"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the benchmark."""
    words = bloom_filter[seeds >> (65 - len(bloom_filter).bit_length())]
    hit_indices = np.flatnonzero(words)
    for shift in _BLOOM_FILTER_SHIFTS:
        bit = (seeds[hit_indices] >> shift) & 63
        hit_indices = hit_indices[(words[hit_indices] >> bit) & 1 == 1]
    return hit_indices


def _extract_candidate_seeds(
    docs: DataFrame, bloom_filter: np.ndarray, seed_lengths: Sequence[int]
) -> DataFrame:
    """Return the document seeds of the given lengths that pass the Bloom filter, with their positions."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            tokens = TokenBlock.of_terms(batch["text"])
            rolling_hash = RollingHash(tokens.hashes)
            for seed_length in seed_lengths:
                starts = np.flatnonzero(tokens.remaining >= seed_length)
                seeds = rolling_hash.windows(starts, seed_length)
                hit_indices = _probe_bloom_filter(broadcast_filter.value, seeds)
                hits = batch.select(DOC_KEY_COLUMNS).take(
                    tokens.row[starts[hit_indices]]
                )
                hits = hits.append_column(
                    "seed", pa.array(seeds[hit_indices].view(np.int64))
                )
                yield hits.append_column(
                    "position", pa.array(tokens.position[starts[hit_indices]])
                )

    return select_with_key(docs, "text").mapInArrow(
        scan_partition, "doc_id long, variant long, seed long, position int"
    )


def _build_seed_index(items: DataFrame, min_coverage: float) -> DataFrame:
    """Build an inverted index from each seed to the items containing it and the token ``positions`` it covers.

    A phrase shared by many items would pair all of them with every document containing it. To avoid this
    join explosion, each item prunes shared seeds as long as the tokens they cover, counted in ``granted``,
    stay below the coverage threshold. Every true match therefore still has a seed in the index.
    """
    seeds = items.selectExpr(
        "item",
        "seed_length",
        "size(tokens) AS size",
        "posexplode(seeds) AS (start, seed)",
    )
    common_seeds = (
        seeds.groupBy("seed")
        .agg(F.expr("min(item) <> max(item) AS common"))
        .where("common")
    )
    seeds = skew_join(seeds, materialize(common_seeds), ["seed"], "left")

    seed_window = Window.partitionBy("item", "common").orderBy("start")
    seeds = seeds.withColumn(
        "gain",
        F.least(F.col("start") - F.lag("start").over(seed_window), "seed_length"),
    )
    seeds = seeds.withColumn(
        "reach", F.when(F.col("common"), F.sum("gain").over(seed_window))
    )
    is_pruned = F.coalesce(F.col("reach") / F.col("size") < min_coverage, F.lit(False))
    n_pruned_tokens = F.max(F.when(is_pruned, F.col("reach")).otherwise(0)).over(
        Window.partitionBy("item")
    )
    positions = F.array_distinct(
        F.flatten(F.collect_list(F.expr("sequence(start, start + seed_length - 1)")))
    )
    indexed_seeds = seeds.withColumn("granted", n_pruned_tokens).where(~is_pruned)
    return indexed_seeds.groupBy("item", "size", "granted", "seed").agg(
        positions.alias("positions")
    )


def _candidates(
    hits: DataFrame, seed_index: DataFrame, min_coverage: float
) -> DataFrame:
    """Return document-item pairs whose seed coverage, an upper bound on tile coverage, meets the threshold."""
    pairs = skew_join(hits.drop("position"), seed_index, ["seed"]).groupBy(
        *DOC_KEY_COLUMNS, "item", "size", "granted"
    )
    pairs = pairs.agg(
        F.expr("size(array_distinct(flatten(collect_set(positions)))) AS seeded")
    )
    return pairs.where(F.expr("(seeded + granted) / size") >= min_coverage).select(
        *DOC_KEY_COLUMNS, "item"
    )


def _tile_pair(
    tokens: np.ndarray,
    seeds: np.ndarray,
    hit_seeds: np.ndarray,
    hit_positions: np.ndarray,
) -> list[Tile]:
    """Run greedy string tiling between an item and the document spans covered by their shared seeds.

    Tiles cannot extend beyond those spans, and the spans' tokens can be reconstructed from the item.
    """
    min_match = len(tokens) - len(seeds) + 1
    tokens = tokens.view(np.uint64)
    offsets = np.arange(min_match)
    seed_order = np.argsort(seeds)
    item_starts = seed_order[np.searchsorted(seeds, hit_seeds, sorter=seed_order)]
    covered_positions = (hit_positions[:, None] + offsets).ravel()
    # The position after each span holds the sentinel token 0, which terminates any match.
    positions = np.union1d(covered_positions, hit_positions + min_match)
    doc_tokens = np.zeros(len(positions), np.uint64)
    doc_tokens[np.searchsorted(positions, covered_positions)] = tokens[
        (item_starts[:, None] + offsets).ravel()
    ]
    tiles = greedy_string_tiling(tokens, doc_tokens, min_match)
    return sorted(
        tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
    )
