"""Audit document filters: how many rows each removes under every ordering, and how much they overlap.

Spark aggregates the corpus into a histogram of *masks*, bitmasks of the filters a document fails. Each
order is represented as a row of positions, one per filter. The min-plus product of the two matrices gives
the step at which each mask is removed under each order, and the counts come from a weighted scatter-add
over those steps. The texts are therefore scanned once, regardless of the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.documents import WORD_PATTERN
from grantloom.llm.joins import skew_join
from grantloom.workspace import materialize

# Each group's histogram must fit in a single task, and has at most 2 ** MAX_FILTERS rows.
MAX_FILTERS = 20
MAX_PERMUTED_FILTERS = 8
_CELLS_PER_BLOCK = 1 << 22


def flag_quality_failures(
    docs: DataFrame,
    *,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``source``, with failure flags for five common quality filters.

    The flags are ``short``, ``repetitive`` (low ratio of distinct words), ``shouting`` (high ratio of A-Z to
    code points), ``symbolic`` (matches the ``symbols`` regex) and ``copied`` (a smaller id has the same text).

    Null texts are treated as empty, and texts are never truncated. Rows with the same id are not
    duplicates of each other, and null ids are excluded from duplicate detection. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    n_words, n_distinct, n_capitals, n_chars = (
        count.cast("long")
        for count in (
            F.size("words"),
            F.size(F.array_distinct("words")),
            F.regexp_count("text", F.lit("[A-Z]")),
            F.length("text"),
        )
    )
    flags = {
        "short": n_words < min_words,
        "repetitive": 100 * n_distinct < min_distinct_percent * n_words,
        "shouting": 100 * n_capitals > max_capital_percent * n_chars,
        "symbolic": F.col("text").rlike(symbols),
    }
    flagged = materialize(
        texts.withColumns({**flags, "digest": F.unhex(F.sha2("text", 256))}).drop(
            "text", "words"
        )
    )

    id_ranges = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("latest")
    )
    originals = materialize(id_ranges.where("original < latest").drop("latest"))
    is_duplicate = F.expr("coalesce(doc_id > original, false) AS copied")
    return skew_join(flagged, originals, ["digest"], "left").select(
        "doc_id", "source", *flags, is_duplicate
    )


def audit_filters(
    rows: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    *,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Compute filter removal statistics for each group of ``rows``, per filter order and step.

    Args:
        filters: Mapping from filter name to its failure condition; a null condition counts as a pass.
        part: String grouping key, such as the source; null forms its own group.
        losses: Extra output columns, each a boolean or integer expression summed over the removed rows.
        orders: Filter orders to evaluate, each a permutation of the filter names. Defaults to all permutations.

    Returns:
        One row per ``part``, ``filter_order`` (an array) and ``step`` (one-based), including zero counts. Each has
        the step's ``filter``, the number of rows ``kept`` after it and ``removed`` by it, rows that fail it but
        were removed earlier (``redundant``), rows that fail only this filter (``unique_fails``), the ``losses``,
        and ``shapley``. ``shapley`` is the filter's ``removed`` summed over the orders; when all permutations are
        evaluated, dividing by their number gives the filter's Shapley value. Duplicate rows are each counted,
        other columns are ignored, and empty input returns no rows.
    """
    names, losses = list(filters), dict(losses or {})
    order_matrix = _build_order_matrix(names, orders)
    loss_names = list(losses)
    count_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_names,
        "shapley",
    ]
    if (
        len({"part", "filter_order", "step", "filter", *count_columns})
        < len(count_columns) + 4
    ):
        raise ValueError(
            f"the losses {loss_names} reuse the name of another column of the audit"
        )

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    weights = (
        F.coalesce(F.sum(weight.cast("long")), F.lit(0))
        for weight in (F.lit(1), *losses.values())
    )
    histogram = rows.groupBy(part.cast("string").alias("part"), mask.alias("mask"))
    histogram = histogram.agg(F.array(*weights).alias("weights"))

    def audit_group(group: pa.Table) -> pa.Table:
        failure_matrix = (
            group["mask"].to_numpy()[:, None] >> np.arange(len(names))
        ) & 1 == 1
        weight_matrix = (
            group["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(failure_matrix), -1)
        )
        step_counts = _compute_step_counts(failure_matrix, weight_matrix, order_matrix)
        step_filters = pa.array(names).take(order_matrix.ravel())
        filter_orders = pa.ListArray.from_arrays(
            np.arange(0, len(step_filters) + 1, len(names), dtype=np.int32),
            step_filters,
        )
        return pa.table(
            {
                "part": pa.repeat(group["part"][0], len(step_filters)),
                "filter_order": filter_orders.take(
                    np.arange(len(step_filters)) // len(names)
                ),
                "step": np.arange(len(step_filters), dtype=np.int32) % len(names) + 1,
                "filter": step_filters,
                **{
                    name: values.ravel()
                    for name, values in zip(count_columns, step_counts, strict=True)
                },
            }
        )

    counts_ddl = ", ".join(f"`{name}` long" for name in count_columns)
    schema = f"part string, filter_order array<string>, step int, filter string, {counts_ddl}"
    return histogram.groupBy("part").applyInArrow(audit_group, schema)


def compute_removal_steps(failure_matrix: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Return the zero-based step at which each mask is removed under each order, or the filter count if never removed.

    This is the min-plus product of a cost matrix with the inverse permutations of the orders. A failed
    filter costs 0, and a passed filter costs the filter count, which acts as infinity.
    """
    n_filters = orders.shape[1]
    costs = np.where(failure_matrix, 0, n_filters).astype(np.int8)
    positions = np.argsort(orders, axis=1).astype(np.int8)
    steps = np.full((len(failure_matrix), len(orders)), n_filters, np.int8)
    for index in range(n_filters):
        np.minimum(steps, costs[:, index, None] + positions[:, index], out=steps)
    return steps


def _compute_step_counts(
    failure_matrix: np.ndarray, weights: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Return the :func:`audit_filters` counts, indexed by order and step. Each mask's first weight is its row count."""
    n_orders, n_filters = orders.shape
    step_totals = np.zeros((n_orders, n_filters + 1, weights.shape[1]), np.int64)
    masks_per_block = max(_CELLS_PER_BLOCK // n_orders, 1)
    for start in range(0, len(failure_matrix), masks_per_block):
        block = slice(start, start + masks_per_block)
        np.add.at(
            step_totals,
            (np.arange(n_orders), compute_removal_steps(failure_matrix[block], orders)),
            weights[block, None],
        )
    removed, *losses = np.moveaxis(step_totals[:, :n_filters], 2, 0)

    n_rows = weights[:, 0]
    kept = n_rows.sum() - removed.cumsum(axis=1)
    # A row that fails a filter is removed at or before that filter's step.
    redundant = (n_rows @ failure_matrix)[orders] - removed
    unique_fails = (n_rows * (failure_matrix.sum(axis=1) == 1)) @ failure_matrix
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, orders, removed)
    return [kept, removed, redundant, unique_fails[orders], *losses, shapley[orders]]


def _build_order_matrix(
    names: Sequence[str], orders: Sequence[Sequence[str]] | None
) -> np.ndarray:
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    if orders is None:
        if len(names) > MAX_PERMUTED_FILTERS:
            raise ValueError(
                f"name the orders to try for more than {MAX_PERMUTED_FILTERS} filters"
            )
        orders = list(permutations(names))
    if not orders or any(sorted(order) != sorted(names) for order in orders):
        raise ValueError(
            f"there must be an order, and each must name each of {list(names)} once"
        )
    return np.array([[names.index(name) for name in order] for order in orders])
