"""Skew-resistant joins for materialized DataFrames whose larger side has hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.workspace import materialize, task_count

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20
_SAMPLED_ROWS_PER_TASK = 100

# Each Bloom filter block has eight 64-bit lanes, and a key sets one bit per lane. The false positive
# rate is under 1% at 48 keys per block, and about one third at 128.
_BLOOM_LANES = 8
_BLOOM_KEYS_PER_BLOCK = 48
_MAX_BLOCKS = MAX_BROADCAST_BYTES // (8 * _BLOOM_LANES)
MAX_BLOOM_FILTER_KEYS = 128 * _MAX_BLOCKS


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the join key columns from ``rows``."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte limits."""
    if table.count() > MAX_BROADCAST_ROWS:
        return False
    size_bytes = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`null_safe_join`, spreading the hot keys of ``rows`` across tasks.

    Supports inner joins and all left join types. A small ``table`` is broadcast. Otherwise each hot
    key is salted across as many tasks as its rows would fill, and only those keys are replicated in
    ``table``. Both sides are scanned more than once, so pass materialized DataFrames.
    """
    if is_broadcastable(table):
        return null_safe_join(rows, F.broadcast(table), on, how)
    hot_keys = F.broadcast(_hot_keys(rows, on))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(hot_keys, F.xxhash64(*on) == F.col("_hot_key"), "left")
        return joined_df.withColumn("_ways", F.coalesce("_ways", F.lit(1))).drop(
            "_hot_key"
        )

    salt_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
    salted_df = (
        with_salt_count(rows)
        .withColumn("_salt", F.pmod(salt_hash, "_ways"))
        .drop("_ways")
    )
    replicated_df = (
        with_salt_count(table)
        .withColumn("_salt", F.expr("explode(sequence(0L, _ways - 1))"))
        .drop("_ways")
    )
    return null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling it, into possible matches and definite non-matches against ``table``.

    ``table`` should be materialized. Its keys are broadcast as a blocked Bloom filter whose bit array is
    capped at :data:`MAX_BROADCAST_BYTES`. Above :data:`MAX_BLOOM_FILTER_KEYS` keys the split is still
    correct, but false positives put most rows in the first DataFrame.
    """
    n_blocks = min(table.count() // _BLOOM_KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    hash_cols = {
        "_block": F.pmod(F.xxhash64(*on), F.lit(n_blocks)),
        "_bits": F.xxhash64(F.lit(_BLOOM_LANES), *on),
    }
    masks = {
        f"_lane_{lane}": f"shiftleft(1L, int(shiftright(_bits, {6 * lane}) & 63))"
        for lane in range(_BLOOM_LANES)
    }
    lane_aggs = (F.expr(f"bit_or({mask}) AS {lane}") for lane, mask in masks.items())
    blocks_df = materialize(
        table.withColumns(hash_cols).groupBy("_block").agg(*lane_aggs)
    )

    probed_df = rows.withColumns(hash_cols).join(
        F.broadcast(blocks_df), "_block", "left"
    )
    may_match = F.expr(
        " AND ".join(
            f"(coalesce({lane}, 0L) & {mask}) <> 0" for lane, mask in masks.items()
        )
    )
    return probed_df.where(may_match).drop(*hash_cols, *masks), probed_df.where(
        ~may_match
    ).drop(*hash_cols, *masks)


def _hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys need more than one task, and how many tasks each needs.

    Returns at most as many keys as there are tasks. The estimate affects only partitioning, never the
    join result.
    """
    n_tasks = task_count(rows.sparkSession)
    n_rows = max(rows.count(), 1)
    sample_size = min(n_rows, n_tasks * _SAMPLED_ROWS_PER_TASK)
    sampled_keys = rows.select(F.xxhash64(*on).alias("_hot_key")).sample(
        fraction=sample_size / n_rows, seed=0
    )
    salt_counts = sampled_keys.groupBy("_hot_key").agg(
        F.ceil(F.count("*") * n_tasks / sample_size).alias("_ways")
    )
    return materialize(
        salt_counts.where("_ways > 1").orderBy(F.desc("_ways")).limit(n_tasks)
    )
