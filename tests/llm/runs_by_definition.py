"""Brute-force reference implementation that finds periodic runs by comparing a text with itself at every offset."""

from hashlib import sha256

import numpy as np


def runs_of(words, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for each run, sorted by start and then period."""
    vocabulary = {}
    ids = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def summary_of(doc_id, words):
    runs = runs_of(words)
    remaining_words = remove_repeated_words(words, runs)
    longest_run = (None,) * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest_run = (start, length, period, 1000 * length // period)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(remaining_words))
    )
    return (
        doc_id,
        len(runs),
        *longest_run,
        *digests,
        len(words),
        len(words) - len(remaining_words),
    )
