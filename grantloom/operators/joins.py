"""Null-safe lookup joins for manually maintained tables, where a null key matches a null key.

Lookup tables have no broadcast hint. Spark broadcasts a table if its measured size allows, and
otherwise shuffles it, in which case adaptive query execution (AQE) splits skewed partitions. AQE can
only split the left side, and only if both sides come directly from a shuffle, so a lookup can also
salt the hot keys of either side itself.

For a chain of lookups, :class:`PinnedPartitioner` partitions the rows once and co-partitions each table with them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.errors import SchemaError
from grantloom.functions.names import column, quote_identifier, quote_identifiers
from grantloom.operators import columns
from grantloom.workspace import estimated_bytes, materialize, task_count

JoinKeys = Sequence[str] | Mapping[str, str] | None

# Per-task limits for a lookup table. These affect performance only, not results.
ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 32 << 20
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100

# In stored bytes: the target partition size, and the most one partition may load into an in-memory hash table.
BYTES_PER_PARTITION = 1 << 20
HASHED_BYTES_PER_HOME = 8 << 20

PARTITION_ID_COLUMN = "_home"


@dataclass(frozen=True)
class PinnedPartitioner:
    """Pins rows to a fixed number of partitions, so a chain of lookups on different keys does not reshuffle them.

    Each row stores its partition ID in ``PARTITION_ID_COLUMN``.
    """

    count: int

    @classmethod
    def for_rows(cls, rows: DataFrame, group: Column) -> PinnedPartitioner | None:
        """Return a partitioner sized for ``rows``, or ``None`` if any ``group`` is too large for one task.

        If ``rows`` is large, its groups are scanned eagerly.
        """
        size = estimated_bytes(rows)
        if (
            size > BYTES_PER_TASK
            and not _hot_keys(rows.select(group.alias("group")), ["group"]).isEmpty()
        ):
            return None
        return cls(min(size // BYTES_PER_PARTITION + 2, task_count(rows.sparkSession)))

    def of(self, group: Column) -> Column:
        """Return the partition ID shared by all rows of a group."""
        return F.coalesce(F.pmod(F.hash(group), F.lit(self.count)), F.lit(0))

    def deal(self, rows: DataFrame, group: Column) -> DataFrame:
        """Add the partition ID of each row's group and repartition by it."""
        return rows.withColumn(PARTITION_ID_COLUMN, self.of(group)).repartitionById(
            self.count, PARTITION_ID_COLUMN
        )

    def bring(self, table: DataFrame, group: Column) -> DataFrame:
        """Co-partition a lookup table whose join keys determine the ``group`` of the rows they match."""
        return self._hashed(self.deal(table, group), estimated_bytes(table))

    def bring_wanted(
        self, table: DataFrame, rows: DataFrame, group: Column, keys: Sequence[str]
    ) -> DataFrame:
        """Co-partition any other lookup table by replicating each row to the partitions where ``rows`` has its keys."""
        key_partitions = rows.select(
            *quote_identifiers(keys), self.of(group).alias(PARTITION_ID_COLUMN)
        ).distinct()
        replicated = _null_safe_join(
            table, key_partitions.hint("merge"), {key: key for key in keys}, "inner"
        )
        size = estimated_bytes(table) + estimated_bytes(key_partitions)
        return self._hashed(
            replicated.repartitionById(self.count, PARTITION_ID_COLUMN), size
        )

    def _hashed(self, table: DataFrame, size: int) -> DataFrame:
        """Hint a shuffle hash join if the table fits; sort-merge would sort the rows, duplicates included, for each lookup."""
        return (
            table.hint("shuffle_hash")
            if size <= self.count * HASHED_BYTES_PER_HOME
            else table
        )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` once, for a chain of aggregations that all group by at least those keys.

    A large input is materialized and its keys scanned eagerly. If any key is too large for one task, the
    repartition is skipped, and each aggregation does a partial aggregation before its own shuffle.
    """
    if estimated_bytes(rows) > BYTES_PER_TASK:
        rows = materialize(rows)
        if not _hot_keys(rows, keys).isEmpty():
            return rows
    return rows.repartition(*quote_identifiers(keys))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys = None,
    *,
    only_where: Column | None = None,
    unique: bool = False,
    fans_out: bool = False,
    skewed_like: DataFrame | None = None,
    bring: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``table`` onto ``rows``, matching keys null-safely.

    The column order of ``rows`` is preserved. Unmatched rows get nulls, and rows with several matches
    are repeated. Non-key columns of ``table`` that also exist in ``rows`` are suffixed with ``.x`` and ``.y``.

    Args:
        on: Join key names, or a mapping from names in ``rows`` to names in ``table``. Defaults to
            all shared column names.
        only_where: Look up only the rows that satisfy this condition; the others get nulls.
        unique: Fail the query if it encounters a duplicate key in ``table``.
        fans_out: Salt the hot keys of ``table`` to spread their matches across tasks. This costs one
            extra, eager scan of a large ``table``. The keys must have the same types on both sides.
        skewed_like: Salt the hot keys of ``rows`` instead. Pass ``rows`` itself, or a DataFrame with
            the same keys that is cheaper to scan. If it is large, its keys are scanned eagerly.
            The keys must have the same types on both sides.
        bring: Co-partitions ``table`` using the :class:`PinnedPartitioner` that partitioned ``rows``.
            ``rows`` is then not reshuffled, unless a hot key has to be salted.
    """
    if fans_out and skewed_like is not None:
        raise ValueError("a lookup splits the hot keys of one side only")
    keys = resolve_join_keys(rows, table, on)
    if unique:
        table = _assert_unique_keys(table, list(keys.values()))
    conflicts = [
        n for n in columns.columns_except(table, keys.values()) if n in rows.columns
    ]
    rows = columns.rename(rows, {name: f"{name}.x" for name in conflicts})
    table = columns.rename(table, {name: f"{name}.y" for name in conflicts})
    if fans_out and estimated_bytes(table) > BYTES_PER_TASK:
        hot_keys = _hot_keys(table, list(keys.values()))
        if not hot_keys.isEmpty():
            return _salted_lookup(rows, table, keys, hot_keys, only_where)
    if skewed_like is not None and estimated_bytes(skewed_like) > BYTES_PER_TASK:
        right_to_left = {right: left for left, right in keys.items()}
        hot_keys = _hot_keys(skewed_like, list(right_to_left.values()))
        if not hot_keys.isEmpty():
            salted = _assign_salt(rows, hot_keys)
            replicated = _replicate_across_salts(table, hot_keys, right_to_left).drop(
                "_ways"
            )
            return _null_safe_join(
                salted, replicated, {**keys, "_share": "_share"}, "left", only_where
            ).drop("_share")
    if bring is not None:
        return _null_safe_join(
            rows,
            bring(table),
            {**keys, PARTITION_ID_COLUMN: PARTITION_ID_COLUMN},
            "left",
            only_where,
        )
    return _null_safe_join(rows, table, keys, "left", only_where)


def anti_join(
    rows: DataFrame,
    baseline: DataFrame,
    on: JoinKeys = None,
    *,
    is_distinct: bool = False,
) -> DataFrame:
    """Return the rows whose keys are not in ``baseline``, preserving duplicates.

    Spark can only split skewed partitions on the left side of an anti join, so the baseline keys are
    deduplicated first, unless ``is_distinct`` says they are already unique.
    """
    keys = resolve_join_keys(rows, baseline, on)
    baseline_keys = columns.keep(baseline, list(keys.values()))
    return _null_safe_join(
        rows,
        baseline_keys if is_distinct else baseline_keys.distinct(),
        keys,
        "left_anti",
    )


def semi_join(rows: DataFrame, wanted: DataFrame, on: JoinKeys = None) -> DataFrame:
    """Return the rows whose keys are in ``wanted``, which should have few or no duplicate keys."""
    return _null_safe_join(
        rows, wanted, resolve_join_keys(rows, wanted, on), "left_semi"
    )


def lookup_with_fallback(
    rows: DataFrame,
    overrides: DataFrame,
    defaults: DataFrame,
    *,
    value: str,
    flag: str,
    between: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Look up ``value`` in ``overrides``, falling back to ``defaults`` where it is missing or null.

    Each table is joined on the columns it shares with ``rows``. The ``flag`` column is true where an
    override was used. ``between`` transforms the rows after the first of the two lookups.
    """
    override_keys = resolve_join_keys(rows, overrides, None)
    default_keys = resolve_join_keys(rows, defaults, None)
    rows = between(lookup(rows, overrides, override_keys))
    rows = lookup(rows, columns.rename(defaults, {value: "_default"}), default_keys)
    resolved = {
        flag: F.isnotnull(column(value)),
        value: F.coalesce(column(value), "_default"),
    }
    return rows.withColumns(resolved).drop("_default")


def cross_join_single_row(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row.

    The values are null if ``parameters`` is empty, and the query fails if it has more than one row.
    """
    columns.require_distinct_names([*rows.columns, *parameters.columns])
    return rows.withColumns(
        {name: columns.keep(parameters, [name]).scalar() for name in parameters.columns}
    )


def resolve_join_keys(
    rows: DataFrame, table: DataFrame, on: JoinKeys
) -> dict[str, str]:
    """Map the join keys of ``rows`` to those of ``table``, and validate that they exist on both sides."""
    if on is None:
        on = [name for name in rows.columns if name in table.columns]
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not keys:
        raise SchemaError("the two tables have no column to join on")
    columns.require_columns(rows, keys)
    columns.require_columns(table, keys.values(), "the lookup table")
    return keys


def _null_safe_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    how: str,
    row_filter: Column | None = None,
) -> DataFrame:
    """Join with null-safe equality, aliasing the right keys to avoid ambiguous columns in self-joins."""
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(keys.values())}
    # The partition ID needs plain equality for Spark to recognize that both sides are already co-partitioned.
    predicates = (
        f"{quote_identifier(left)} {'=' if left == PARTITION_ID_COLUMN else '<=>'} {key_aliases[right]}"
        for left, right in keys.items()
    )
    join_condition = F.expr(" AND ".join(predicates))
    if row_filter is not None:
        # Express the filter as an extra equi-join key, so a row is rejected once rather than once per match.
        join_condition &= F.when(
            row_filter, F.isnull(quote_identifier(next(iter(keys))))
        ) == F.isnull("_key_0")
    return rows.join(columns.rename(table, key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _hot_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys estimated to need more than one task, with their task counts (``_ways``)."""
    sample = columns.keep(table, keys).sample(
        fraction=_SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, seed=0
    )
    tasks_per_key = sample.groupBy(*quote_identifiers(keys)).agg(
        F.ceil(F.count("*") / _SAMPLED_ROWS_PER_TASK).alias("_ways")
    )
    return materialize(
        tasks_per_key.where("_ways > 1").orderBy(F.desc("_ways")).limit(MAX_HOT_KEYS)
    )


def _salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    hot_keys: DataFrame,
    row_filter: Column | None,
) -> DataFrame:
    """Left join by salting the hot keys of ``table`` and replicating the matching rows across all salts.

    A hot key always has a match, so a replica whose salt bucket is empty is dropped rather than null-filled.
    """
    salted = _assign_salt(table, hot_keys).withColumn("_is_match", F.lit(True))
    joined = _null_safe_join(
        _replicate_across_salts(rows, hot_keys, keys, row_filter),
        salted,
        {**keys, "_share": "_share"},
        "left",
        row_filter,
    )
    return joined.where("_is_match OR _ways IS NULL").drop(
        "_ways", "_share", "_is_match"
    )


def _assign_salt(side: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Assign each row a salt (``_share``), which is always 0 for keys that are not hot.

    The hot keys are broadcast, because a shuffle join would send each hot key to one task before it is salted.
    """
    keys = {name: name for name in columns.columns_except(hot_keys, ["_ways"])}
    hashable_columns = [
        name
        for name, dtype in side.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(
        F.xxhash64(*quote_identifiers(hashable_columns), F.spark_partition_id()),
        F.coalesce("_ways", F.lit(1)),
    )
    return (
        _null_safe_join(side, F.broadcast(hot_keys), keys, "left")
        .withColumn("_share", salt)
        .drop("_ways")
    )


def _replicate_across_salts(
    side: DataFrame,
    hot_keys: DataFrame,
    keys: Mapping[str, str],
    row_filter: Column | None = None,
) -> DataFrame:
    """Replicate each row once per salt (``_share``) of its key; ``_ways`` is null unless the key is hot."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_ways", F.lit(1)) - 1))
    return _null_safe_join(
        side, F.broadcast(hot_keys), keys, "left", row_filter
    ).withColumn("_share", salts)


def _assert_unique_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the query on duplicate keys. The check runs inside a filter so the optimizer cannot prune it."""
    message = F.concat(
        F.lit("repeated lookup key "), F.to_json(F.struct(*quote_identifiers(keys)))
    )
    return (
        table.groupBy(*quote_identifiers(keys))
        .agg(F.count("*").alias("_rows"), F.first(F.struct("*")).alias("_row"))
        .where(F.when(F.col("_rows") > 1, F.raise_error(message)).otherwise(True))
        .select("_row.*")
    )
