import random
from hashlib import sha256

import pytest

from grantloom.llm import queries, sql, substrings
from grantloom.llm.substrings import build_difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, text.split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(tokenized_docs):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in tokenized_docs:
        starts = [
            n
            for n in range(len(tokens) - window + 1)
            if first_doc_by_ngram[tuple(tokens[n : n + window])] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(tokens), len(removed), " ".join(
            word for n, word in enumerate(tokens) if n not in removed
        )


def outcome(spark, rows, **kwargs):
    result = remove_repeated_passages(
        documents(spark, rows, partitions=7), **kwargs
    ).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(row.text.split()))
        for row in result
    ]


def test_difference_cover_generates_all_residues():
    for period in range(1, 130):
        cover = build_difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 1


def test_detects_window_length_passage_at_every_alignment(spark):
    rows = []
    for original_offset in range(31):
        for copy_offset in range(31):
            passage, doc_id = words(f"{original_offset} {copy_offset}", 50), 3 * (
                31 * original_offset + copy_offset
            )
            rows += [
                (doc_id, " ".join(words(doc_id, original_offset) + passage)),
                (doc_id + 1, " ".join(words(doc_id + 1, copy_offset) + passage)),
                (
                    doc_id + 2,
                    " ".join(words(doc_id + 2, copy_offset + 1) + passage[1:]),
                ),
            ]
    assert {
        (doc_id % 3, n_removed) for doc_id, _, n_removed, _ in outcome(spark, rows)
    } == {(0, 0), (1, 50), (2, 0)}


@pytest.mark.parametrize(("window", "period"), [(9, 7), (8, 8), (10, 1)])
def test_dense_repeats_match_brute_force(spark, without_broadcasts, window, period):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-30, 30), generate_text(n, rng.randrange(40), vocabulary=2))
        for n in range(70)
    ]
    assert_same_rows(
        outcome(spark, rows, window=window, period=period),
        brute_force_substring_dedup(rows, window),
    )


@pytest.mark.parametrize("fraction", [0.3, 1.0])
def test_sampling_fraction_does_not_affect_results(spark, monkeypatch, fraction):
    monkeypatch.setattr(substrings, "WITNESS_FRACTION", fraction)
    rng = random.Random(3)
    rows = [
        (rng.randrange(-40, 40), generate_text(n, rng.randrange(40), vocabulary=2))
        for n in range(120)
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*rows, (50, None)], partitions=7), window=9, period=7
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join((row.text or "").split()))
        for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup([*rows, (50, "")], 9))


def test_sampling_frequent_sequences_limits_shuffle_skew(spark, monkeypatch):
    monkeypatch.setattr(substrings, "WITNESS_FRACTION", 0.1)
    monkeypatch.setattr(substrings, "_SEARCH_BLOCK_BYTES", 1_000)
    docs = documents(
        spark, [(doc_id, generate_text(1, 50)) for doc_id in range(2_000)]
    ).select("doc_id", "text")
    frequent_df, _ = substrings._sample_frequent_sequences(docs, 50, 31)

    def get_max_group_size(sequences_df):
        flagged_df = substrings._flag_repeated_occurrences(
            substrings._hash_anchors(docs, 50, 31), sequences_df, ["hash_0"]
        )
        return max(
            row["count"]
            for row in flagged_df.where("NOT follows")
            .groupBy("hash_0")
            .count()
            .collect()
        )

    assert (
        get_max_group_size(frequent_df)
        < 60
        < 400
        < get_max_group_size(frequent_df.limit(0))
    )


def test_detects_overlap_between_later_documents_that_extends_beyond_first(spark):
    core = words(1, 45)
    prefix = words(2, 3)
    suffix = words(3, 3)
    rows = [
        (1, " ".join(words(4, 30) + core)),
        (2, " ".join(prefix + core + suffix)),
        (3, " ".join(prefix + core + suffix)),
    ]
    assert sorted(
        (doc_id, n_removed) for doc_id, _, n_removed, _ in outcome(spark, rows)
    ) == [(1, 0), (2, 0), (3, 51)]


def test_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 150_000)
    cases = [
        (1, f"{passage}\n{passage}", f"{passage}\n{passage}", 0),
        (1, passage, passage, 0),
        (
            2,
            f"Titel ü\n\n{passage.replace(' ', chr(9), 5)}\r\nend ",
            "Titel ü\n\nend ",
            60,
        ),
        (3, passage, "", 60),
        (3, passage, "", 60),
        (4, passage.upper(), passage.upper(), 0),
        (None, passage, passage, 0),
        (5, None, None, 0),
        (6, "", "", 0),
        (7, long_text, long_text, 0),
        (8, f"{long_text} tail", "tail", 150_000),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result = remove_repeated_passages(docs).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed) for row in result],
        [(c[0], *c[2:]) for c in cases],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert outcome(spark, []) == []


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.repeated_passage_counts(spark, sample),
        sql.REPEATED_PASSAGE_COUNTS,
        sample,
    )


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"] or "")
        for doc in read_rows(data_root / "sf0.01", "documents")
    ]
    expected = [
        (*counts, sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force_substring_dedup(rows, 50)
    ]
    assert_same_rows(
        queries.repeated_passage_counts(spark, str(data_root / "sf0.01")), expected
    )
