"""Substring deduplication: remove long passages that already occur in an earlier document.

Text is split into words on ASCII whitespace. A word is removed if it falls in a window of
``window`` words that also occurs in a document with a smaller ``doc_id``.

Candidates are found by hashing short n-grams (*anchors*), only at the positions of a difference
cover modulo ``period``. For any two positions, some offset below ``period`` shifts both into the
cover, so two copies of a window share an aligned anchor. Each shared anchor is then expanded to the
full windows that contain it. These are grouped by their 128-bit hashes, which avoids pairwise comparison.

To limit skew, a sample of the documents gives a low ``doc_id`` for each very frequent passage.
Occurrences with a higher id are known repeats and need not be shuffled to the same partition. The
sample only affects load balancing: all documents are searched, and any sample gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_key,
    flatten_doc,
    join_results,
)
from grantloom.llm.expressions import let
from grantloom.llm.joins import MAX_BROADCAST_ROWS
from grantloom.llm.tokens import (
    HASH_BASES,
    RollingHash,
    TokenBlock,
    iter_block_slices,
    iter_text_blocks,
    to_utf8_bytes,
)
from grantloom.workspace import materialize

WINDOW_WORDS = 50
COVER_PERIOD = 31

# About 1 / WITNESS_FRACTION documents with a frequent passage precede the first sampled one and still share a partition.
WITNESS_FRACTION = 0.001

# Perfect difference sets, keyed by period. These are the smallest possible covers.
_PERFECT_DIFFERENCE_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_SEARCH_BLOCK_BYTES = 6 << 20
_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_OCCURRENCE_SCHEMA = (
    "doc_id long, variant int, position int, follows boolean, is_followed boolean"
)


def build_difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every value modulo ``period``."""
    step = math.isqrt(period - 1) + 1
    return _PERFECT_DIFFERENCE_COVERS.get(period) or tuple(
        sorted({*range(step), *(-n % period for n in range(0, period, step))})
    )


def find_repeated_spans(
    docs: DataFrame, *, window: int = WINDOW_WORDS, period: int = COVER_PERIOD
) -> DataFrame:
    """Return the key and repeated ``spans`` of each document that repeats text from an earlier one.

    Spans are sorted, zero-based word ranges with an exclusive ``end``, and are never overlapping or
    adjacent. They are computed on the original input, not on the text left after removal. Repeats within
    a document, or between rows with the same id, do not count. Rows with a null id are ignored.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window's length")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    frequent_anchors, frequent_windows = _sample_frequent_sequences(
        docs, window, period
    )

    anchors = _flag_repeated_occurrences(
        _hash_anchors(docs, window, period), frequent_anchors, ["hash_0"]
    ).where("is_shared")
    window_starts = materialize(
        _expand_and_merge_spans(anchors, before=period - 1, after=1)
    )

    candidates = join_results(docs, window_starts, "inner", variant=_variant_hash())
    windows = _hash_candidate_windows(
        candidates.select(*DOC_KEY_COLUMNS, "doc.text", "spans"), window
    )
    repeats = _flag_repeated_occurrences(
        windows, frequent_windows, ["hash_0", "hash_1"]
    ).where("is_repeat")
    return materialize(_expand_and_merge_spans(repeats, before=0, after=window))


def remove_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS, period: int = COVER_PERIOD
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, and their trailing whitespace, from ``text``.

    All rows are preserved, and null text stays null. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``, overwriting any columns with those names. Texts are searched in full regardless of
    length, and empty input returns no rows.
    """

    @F.arrow_udf("text string, n_words long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result_type = pa.struct([("text", pa.string()), ("n_words", pa.int64())])
        chunks = (
            map(_remove_spans, to_utf8_bytes(texts[block]), spans[block].to_pylist())
            for block in iter_block_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), result_type) for chunk in chunks]
        )

    df = join_results(
        docs,
        find_repeated_spans(docs, window=window, period=period),
        variant=_variant_hash(),
    )
    df = df.withColumn("spans", F.coalesce("spans", F.array())).withColumn(
        "cut", remove_spans_udf("doc.text", "spans")
    )
    return flatten_doc(
        df,
        text=F.when(F.isnotnull("doc.text"), F.col("cut.text")),
        n_words=F.col("cut.n_words"),
        n_removed=F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        removed_spans=F.col("spans"),
    )


def _variant_hash() -> Column:
    """Hash the text to distinguish rows with the same id. 32 bits suffice and keep the key on every anchor small."""
    return F.hash("text")


def _hash_anchors(docs: DataFrame, window: int, period: int) -> DataFrame:
    """Hash the anchor at each cover position, skipping documents shorter than one window."""
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), build_difference_cover(period))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, _SEARCH_BLOCK_BYTES):
            words = TokenBlock.of_words(batch["text"])
            is_valid_start = (words.remaining >= anchor_length) & (
                words.position + words.remaining >= window
            )
            starts = np.flatnonzero(is_valid_start & in_cover[words.position % period])
            yield _build_occurrences(
                batch, words, starts, anchor_length, HASH_BASES[:1]
            )

    return select_with_key(docs, "text", variant=_variant_hash()).mapInArrow(
        hash_batches, f"{_OCCURRENCE_SCHEMA}, hash_0 long"
    )


def _hash_candidate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Hash the full windows that start within a document's ``spans``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, _SEARCH_BLOCK_BYTES):
            words = TokenBlock.of_words(batch["text"])
            in_span = np.zeros(len(words.row), bool)
            doc_masks = np.split(
                in_span, np.searchsorted(words.row, np.arange(1, batch.num_rows))
            )
            for doc_mask, spans in zip(doc_masks, batch["spans"].to_pylist()):
                for span in spans:
                    doc_mask[span["start"] : span["end"]] = True
            yield _build_occurrences(
                batch,
                words,
                np.flatnonzero(in_span & (words.remaining >= window)),
                window,
                HASH_BASES,
            )

    return candidates.mapInArrow(
        hash_batches, f"{_OCCURRENCE_SCHEMA}, hash_0 long, hash_1 long"
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: TokenBlock,
    starts: np.ndarray,
    length: int,
    bases: tuple[int, ...],
) -> pa.RecordBatch:
    """Hash word sequences and flag duplicates within the block.

    ``follows`` is true if the block contains the same sequence under a smaller id, and
    ``is_followed`` is true if it does under a larger id.
    """
    hashes = [
        RollingHash(words.hashes, base).windows(starts, length).view(np.int64)
        for base in bases
    ]
    order = np.lexsort(hashes)
    starts, hashes = starts[order], [values[order] for values in hashes]
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = np.any(
        [values[1:] != values[:-1] for values in hashes], axis=0
    )
    group_starts = np.flatnonzero(is_group_start)
    group_index = np.cumsum(is_group_start) - 1

    keys = batch.select(DOC_KEY_COLUMNS).take(words.row[starts])
    doc_ids = keys["doc_id"].to_numpy()
    return pa.record_batch(
        {
            **dict(zip(DOC_KEY_COLUMNS, keys.columns)),
            "position": words.position[starts],
            "follows": doc_ids
            > np.minimum.reduceat(doc_ids, group_starts)[group_index],
            "is_followed": doc_ids
            < np.maximum.reduceat(doc_ids, group_starts)[group_index],
            **{f"hash_{index}": values for index, values in enumerate(hashes)},
        }
    )


def _sample_frequent_sequences(
    docs: DataFrame, window: int, period: int
) -> tuple[DataFrame, DataFrame]:
    """Return the most frequent anchors and windows in a sample, each with its min and max sampled ``doc_id``.

    Each must start at more than ``1 / MAX_BROADCAST_ROWS`` of the sampled words, so both results fit the broadcast limit.
    """
    sample = materialize(docs.sample(fraction=WITNESS_FRACTION, seed=0))
    max_words = sample.selectExpr(
        "coalesce(sum((octet_length(text) + 1L) DIV 2), 0)"
    ).first()[0]

    def find_frequent(occurrences: DataFrame, *hash_cols: str) -> DataFrame:
        stats = occurrences.groupBy(*hash_cols).agg(
            F.min("doc_id").alias("early_id"),
            F.max("doc_id").alias("late_id"),
            F.count("*").alias("n"),
        )
        return materialize(
            stats.where(
                f"early_id < late_id AND n > {max_words // MAX_BROADCAST_ROWS}"
            ).drop("n")
        )

    full_text_span = F.expr(
        "array(named_struct('start', 0, 'end', octet_length(text))) AS spans"
    )
    windows = _hash_candidate_windows(
        select_with_key(sample, "text", full_text_span, variant=_variant_hash()), window
    )
    return find_frequent(
        _hash_anchors(sample, window, period), "hash_0"
    ), find_frequent(windows, "hash_0", "hash_1")


def _flag_repeated_occurrences(
    occurrences: DataFrame, frequent_sequences: DataFrame, hash_cols: list[str]
) -> DataFrame:
    """Flag occurrences whose sequence also appears under a smaller id (``is_repeat``) or any other id (``is_shared``).

    Occurrences preceded by a smaller id in their block or in ``frequent_sequences`` are known repeats, so
    their partition key is salted with ``doc_id``. This limits skew: the number of documents that send a
    frequent sequence to the same task does not grow with the corpus.
    """
    updated_flags = {
        "follows": F.expr("follows OR coalesce(doc_id > early_id, false)"),
        "is_followed": F.expr("is_followed OR coalesce(doc_id < late_id, false)"),
    }
    occurrences = (
        occurrences.join(F.broadcast(frequent_sequences), hash_cols, "left")
        .withColumns(updated_flags)
        .drop("early_id", "late_id")
    )
    hash_window = Window.partitionBy(
        *hash_cols, F.when(F.col("follows"), F.col("doc_id"))
    )
    is_repeat = F.col("follows") | (F.col("doc_id") > F.min("doc_id").over(hash_window))
    is_source = F.max("is_followed").over(hash_window) | (
        F.col("doc_id") < F.max("doc_id").over(hash_window)
    )
    return occurrences.withColumns(
        {"is_repeat": is_repeat, "is_shared": is_repeat | is_source}
    )


def _expand_and_merge_spans(
    occurrences: DataFrame, *, before: int, after: int
) -> DataFrame:
    """Expand each occurrence's position to a span, then merge overlapping or adjacent spans per document."""

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(
            F.greatest(first - before, F.lit(0)).alias("start"),
            (last + after).alias("end"),
        )

    def merge_spans(positions: Column) -> Column:
        def has_gap(position: Column, neighbour_index: Column) -> Column:
            return F.coalesce(
                F.abs(position - F.get(positions, neighbour_index)) > before + after,
                F.lit(True),
            )

        run_starts = F.filter(
            positions, lambda position, index: has_gap(position, index - 1)
        )
        run_ends = F.filter(
            positions, lambda position, index: has_gap(position, index + 1)
        )
        return F.zip_with(run_starts, run_ends, build_span)

    return occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
        let(F.sort_array(F.collect_set("position")), merge_spans).alias("spans")
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """Return the text with the words in ``spans`` removed, and its original word count."""
    is_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(is_word[1:] > is_word[:-1]), len(text))
    boundaries = [
        0,
        *(offsets[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        len(offsets) - 1,
    )
