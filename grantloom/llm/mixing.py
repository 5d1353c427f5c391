"""Mix sources to target weights using systematic sampling.

A source's sampling rate, its target divided by its size, is the expected number of copies of each of
its documents. The cumulative sum of these rates is shifted by one random offset per source, and a
document is emitted once for each integer that its interval of the sum crosses. Documents are sorted
by size, so the sampled word count differs from the target by less than the source's largest document.

Implemented entirely with native Spark expressions; no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    join_selected_documents,
    select_with_key,
    flatten_doc,
)
from grantloom.llm.joins import null_safe_join, skew_join
from grantloom.operators.ordering import number_rows
from grantloom.workspace import materialize

MAX_REPEATS = 3

# Prefix sums of these types fit in 38 digits of precision, so rounding cannot add or drop a copy.
_EXACT_DECIMAL_TYPE = "decimal(18,14)"
_POSITION_TYPE = "decimal(16,0)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = number_rows(
        materialize(docs.select("source").distinct()), ["source"], "rank"
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("rank") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    ``budget`` times the total word count is allocated in proportion to the ``weight`` of each
    ``source`` in ``weights``. Each target is capped at ``max_repeats`` times the source size, and the
    excess is redistributed to the other sources. The result has the row's key, ``source``, ``size``
    (word count), ``source_size``, ``target`` and ``copies``, and is deterministic given the rows and ``seed``.

    Null text has size 0, and a null source is treated as its own source. Sources with no words or no
    positive weight get no copies; multiple weights for one source are summed. Duplicate rows, and rows
    with a duplicate or null ID, each count as a document. Text is never truncated, and empty input
    returns no rows.
    """
    if budget < 0 or not 1 <= max_repeats < 10_000:
        raise ValueError(
            "the budget must not be negative, and max_repeats must be between 1 and 9999"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes_df = materialize(
        select_with_key(
            docs, "source", word_count.alias("size"), variant=_variant_hash()
        )
    )
    sizes_df = sizes_df.withColumn("lot", F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS))
    ranked_df = number_rows(
        sizes_df, ["source", "size", "lot", *DOC_KEY_COLUMNS], "place"
    ).drop("lot")

    sources = ranked_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        null_safe_join(sources, weights, ["source"], "left").fillna({"weight": 0.0})
    )
    max_target = F.col("source_size") * float(max_repeats)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, budget, max_target),
        max_target,
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / (1 << 30)
    sources = sources.withColumns({"target": target, "rate": rate, "offset": offset})

    copies = count_systematic_copies(
        F.col("place") - F.col("first"), F.col("rate"), F.col("offset")
    )
    plan_df = skew_join(ranked_df, sources, ["source"])
    return plan_df.select(
        *DOC_KEY_COLUMNS,
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, **plan_options: float
) -> DataFrame:
    """Replicate each document by the number of copies computed by :func:`plan_mix`.

    Adds a 1-based ``copy_no`` column, overwriting any existing column of that name. Rows with the same
    ID, text and source are deduplicated to one representative, which receives all of their copies.
    """
    copy_counts = plan_mix(docs, weights, **plan_options).groupBy(*DOC_KEY_COLUMNS)
    copy_counts = copy_counts.agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    ).where("copies > 0")
    selected_df = join_selected_documents(
        docs, materialize(copy_counts), variant=_variant_hash()
    )
    return flatten_doc(selected_df, copy_no=F.explode(F.sequence(F.lit(1), "copies")))


def count_systematic_copies(position: Column, rate: Column, offset: Column) -> Column:
    """Count the integers crossed when a document's ``rate`` is added to the running total starting at ``offset``.

    All documents in a source have the same rate, so the prefix sum is ``rate`` times the 0-based ``position``.
    """
    rate = rate.cast(_EXACT_DECIMAL_TYPE)
    prefix_sum = offset.cast(_EXACT_DECIMAL_TYPE) + rate * position.cast(_POSITION_TYPE)
    return (F.floor(prefix_sum + rate) - F.floor(prefix_sum)).cast("int")


def _variant_hash() -> Column:
    return F.xxhash64(F.isnull("source"), "source", "text")


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_target: Column
) -> float:
    """Solve for words per unit weight by water-filling: reallocate the budget until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_target
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        next_estimate = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
