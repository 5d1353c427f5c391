"""Detect and collapse periodic runs: words, lines or passages repeated consecutively in a text.

A *run* is a maximal periodic span of words, described by its smallest period. Each text's word IDs are
compressed into a Re-Pair grammar. Every run crosses the boundary of the lowest nonterminal that derives
all of it, so runs are searched once per nonterminal, shifted to each of its occurrences, and merged.
Words are compared exactly, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.documents import flatten_doc, words_digest
from grantloom.llm.grammar import Grammar
from grantloom.llm.tokens import iter_block_slices, to_utf8_bytes

MIN_WORDS = 6
MIN_REPEATS = 4

_PERIODS_PER_BLOCK = 1 << 18
_RESULT_SCHEMA = "text string, n_words long, n_dropped long, runs array<struct<start long, length long, period long>>"


class PeriodicRuns(NamedTuple):
    """Half-open spans from ``start`` to ``end`` in which symbols ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, index: np.ndarray) -> PeriodicRuns:
        """Select or reorder runs by index."""
        return PeriodicRuns(*(values[index] for values in self))


def collapse_runs(
    docs: DataFrame, *, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each run of at least ``min_words`` words and ``min_repeats`` periods to its first period.

    A word and its leading whitespace are dropped if the word lies past the first period of any run.
    Adds ``n_words``, ``n_dropped`` and ``runs``, overwriting existing columns of those names. Each run
    has a 0-based ``start``, a ``length`` and a ``period``, measured in words of the original text. Runs
    are sorted by start and then period, and may overlap.

    Null or empty text is unchanged and has no runs. Each text is searched in full by a single task,
    regardless of length. Rows are processed independently of their IDs, and empty input returns no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")

    @F.arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_block(texts[block], min_words, min_repeats)
                for block in iter_block_slices(texts)
            ]
        )

    result_df = docs.select(F.struct("*").alias("doc"), collapse("text").alias("found"))
    return flatten_doc(
        result_df,
        **{
            name: F.col("found")[name]
            for name in result_df.schema["found"].dataType.names
        },
    )


def summarize_runs(docs: DataFrame, **thresholds: int) -> DataFrame:
    """Summarize the output of :func:`collapse_runs` in one compact row per document.

    Includes ``doc_id``, ``n_runs``, the longest run (ties broken by earliest start, then smallest period; null
    if there are no runs) with its repeat count in thousandths, and SHA-256 digests of all runs and of the retained words.
    """
    collapsed_df = collapse_runs(
        docs.select("doc_id", "text"), **thresholds
    ).withColumn(
        "longest",
        F.expr(
            "array_min(transform(runs, run -> struct(-run.length AS rank, run))).run"
        ),
    )
    serialized_runs = F.expr(
        r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    )
    return collapsed_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        F.sha2(F.concat_ws("", serialized_runs), 256).alias("runs_sha256"),
        words_digest(F.col("text")).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def find_runs(
    word_ids: np.ndarray, text_ids: np.ndarray, min_words: int, min_repeats: int
) -> PeriodicRuns:
    """Find the runs in a batch of concatenated texts, sorted by start and then period."""
    # Give each text a disjoint set of symbols so that it gets its own grammar.
    symbols = np.unique(text_ids * (len(word_ids) + 1) + word_ids, return_inverse=True)[
        1
    ]
    gaps = np.flatnonzero(text_ids[:-1] == text_ids[1:]) + 1
    grammar = Grammar(symbols)
    pairs = grammar.pairs(gaps)
    frequency = np.bincount(pairs)[pairs]
    grammar.re_pair(gaps[frequency > 1])
    # A run repeats each of its word pairs, so it cannot cross a start-rule boundary whose pair is below this frequency.
    grammar.fold(gaps[frequency >= min_repeats - 1])

    boundaries = np.flatnonzero(
        (grammar.rule >= 0) & (grammar.end - grammar.start >= min_words)
    )
    boundaries = boundaries[np.argsort(grammar.rule[boundaries], kind="stable")]
    _, first_uses, n_uses = np.unique(
        grammar.rule[boundaries], return_index=True, return_counts=True
    )
    representatives = boundaries[first_uses]
    rules, runs = _find_crossing_runs(
        symbols, grammar, representatives, min_words, min_repeats
    )

    run_idx = np.repeat(np.arange(len(rules)), n_uses[rules])
    use_idx = np.arange(len(run_idx)) - np.searchsorted(run_idx, run_idx)
    shift = (
        boundaries[first_uses[rules[run_idx]] + use_idx]
        - representatives[rules[run_idx]]
    )
    return _merge_overlapping_runs(
        PeriodicRuns(
            runs.start[run_idx] + shift, runs.end[run_idx] + shift, runs.period[run_idx]
        )
    )


class _WindowIndex:
    """Prefix-doubling index of exact IDs for power-of-two windows, for fast longest common extension queries."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._names: list[np.ndarray] = []
        codes, width = symbols, 1
        while len(codes):
            unique_codes, window_ids = np.unique(codes, return_inverse=True)
            if len(unique_codes) == len(codes):
                break
            self._names.append(window_ids.astype(np.int32))
            codes = window_ids[:-width] * len(unique_codes) + window_ids[width:]
            width = 2 * width

    def agreement(
        self,
        first: np.ndarray,
        second: np.ndarray,
        limit: np.ndarray,
        *,
        backward: bool,
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions (suffix if ``backward``), capped at ``limit``."""
        match_length = np.zeros_like(limit)
        for level, window_ids in reversed(list(enumerate(self._names))):
            extended_length = match_length + (1 << level)
            offset = -extended_length if backward else match_length
            is_equal = window_ids.take(first + offset, mode="clip") == window_ids.take(
                second + offset, mode="clip"
            )
            match_length = np.where(
                is_equal & (extended_length <= limit), extended_length, match_length
            )
        return match_length


def _find_crossing_runs(
    symbols: np.ndarray,
    grammar: Grammar,
    boundaries: np.ndarray,
    min_words: int,
    min_repeats: int,
) -> tuple[np.ndarray, PeriodicRuns]:
    """Return boundary indices and the runs crossing those ``boundaries``, clipped to each nonterminal's span.

    A crossing run contains a full period immediately before or after the boundary, so both positions
    are tested for every candidate period and extended in both directions.
    """
    starts = grammar.start[boundaries]
    ends = grammar.end[boundaries]
    is_derived = _coverage_mask(starts, ends, len(symbols))
    window_index = _WindowIndex(symbols[is_derived])
    positions = np.append(0, np.cumsum(is_derived))

    run_blocks = [np.empty((4, 0), np.int64)]
    for rule, period in _iter_candidate_periods((ends - starts) // min_repeats):
        left = np.concatenate([boundaries[rule] - period, boundaries[rule]])
        rule = np.tile(rule, 2)
        period = np.tile(period, 2)
        right = left + period
        can_extend = symbols.take(left, mode="clip") == symbols.take(right, mode="clip")
        can_extend |= symbols.take(left - 1, mode="clip") == symbols.take(
            right - 1, mode="clip"
        )
        is_candidate = can_extend & (left >= starts[rule]) & (right <= ends[rule])
        rule = rule[is_candidate]
        period = period[is_candidate]
        left = left[is_candidate]
        right = right[is_candidate]

        start = left - window_index.agreement(
            positions[left], positions[right], left - starts[rule], backward=True
        )
        end = right + window_index.agreement(
            positions[left], positions[right], ends[rule] - right, backward=False
        )
        crosses_boundary = (start < boundaries[rule]) & (boundaries[rule] < end)
        is_run = crosses_boundary & (
            end - start >= np.maximum(min_words, min_repeats * period)
        )
        run_blocks.append(np.stack([period, end, start, rule])[:, is_run])

    # A span also matches at multiples of its period. Those sort later, so deduplication keeps the smallest period.
    all_runs = np.concatenate(run_blocks, axis=1)
    all_runs = all_runs[:, np.lexsort(all_runs)]
    period, end, start, rule = all_runs[
        :, np.diff(all_runs[1:], prepend=-1).any(axis=0)
    ]
    return rule, PeriodicRuns(start, end, period)


def _iter_candidate_periods(
    max_periods: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size blocks that pair each index with every period from 1 to ``max_periods[index]``."""
    offsets = np.append(0, np.cumsum(max_periods))
    for block_start in range(0, offsets[-1], _PERIODS_PER_BLOCK):
        candidate_ids = np.arange(
            block_start, min(block_start + _PERIODS_PER_BLOCK, offsets[-1])
        )
        index = np.searchsorted(offsets, candidate_ids, side="right") - 1
        yield index, candidate_ids - offsets[index] + 1


def _merge_overlapping_runs(fragments: PeriodicRuns) -> PeriodicRuns:
    """Merge run fragments that have the same period and overlap by at least one full period."""
    fragments = fragments.take(np.lexsort((fragments.start, fragments.period)))
    # Offset each period into a disjoint range so that a single running maximum works for all periods.
    period_offset = fragments.period * (fragments.end.max(initial=0) + 1)
    max_end = np.maximum.accumulate(fragments.end + period_offset)
    group_starts = np.flatnonzero(
        fragments.start + period_offset + fragments.period > np.append(-1, max_end)[:-1]
    )
    runs = PeriodicRuns(
        fragments.start[group_starts],
        np.maximum.reduceat(fragments.end, group_starts),
        fragments.period[group_starts],
    )
    return runs.take(np.lexsort((runs.period, runs.start)))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _collapse_block(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    encoded_texts = to_utf8_bytes(texts)
    data = np.frombuffer(b" ".join([b"", *encoded_texts, b""]), np.uint8)
    text_starts = np.cumsum([1, *(len(encoded) + 1 for encoded in encoded_texts)])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = (
        (np.flatnonzero(in_word[:-1] != in_word[1:]) + 1).reshape(-1, 2).T
    )
    word_offsets = np.searchsorted(word_starts, text_starts)

    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(word_ends - word_starts))),
        pa.py_buffer(data[in_word]),
    ]
    word_ids = pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(word_starts), buffers)
    ).indices
    text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    runs = find_runs(word_ids.to_numpy(), text_ids, min_words, min_repeats)

    run_text_ids = text_ids[runs.start]
    is_dropped_word = _coverage_mask(
        runs.start + runs.period, runs.end, len(word_starts)
    )
    is_kept_byte = ~_coverage_mask(
        word_ends[runs.start + runs.period - 1], word_ends[runs.end - 1], len(data)
    )
    for text_id in np.unique(run_text_ids):
        byte_range = slice(text_starts[text_id], text_starts[text_id + 1] - 1)
        encoded_texts[text_id] = data[byte_range][is_kept_byte[byte_range]].tobytes()

    run_fields = {
        "start": runs.start - word_offsets[run_text_ids],
        "length": runs.end - runs.start,
        "period": runs.period,
    }
    run_offsets = np.searchsorted(run_text_ids, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    result_columns = {
        "text": pa.array(
            encoded_texts,
            texts.type,
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        ),
        "n_words": np.diff(word_offsets),
        "n_dropped": np.bincount(text_ids[is_dropped_word], minlength=len(texts)),
        "runs": pa.ListArray.from_arrays(
            run_offsets, pa.record_batch(run_fields).to_struct_array()
        ),
    }
    return pa.record_batch(result_columns).to_struct_array()
