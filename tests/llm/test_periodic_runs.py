import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm import periodic_runs
from grantloom.llm.grammar import Grammar
from grantloom.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.runs_by_definition import remove_repeated_words, runs_of, summary_of
from tests.support.compare import assert_same_rows


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return [rng.randrange(3) for _ in range(rng.randrange(5))]
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
        for _ in range(rng.randint(1, 3))
    )
    return [word for part in parts for word in part[: rng.randrange(150)]]


def detect_runs(words, *limits):
    runs = find_runs(np.array(words, np.int64), np.zeros(len(words), np.int64), *limits)
    return [(start, end - start, period) for start, end, period in zip(*runs)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 8), st.integers(2, 5))
def test_runs_in_short_texts_match_reference(words, min_words, min_repeats):
    assert detect_runs(words, min_words, min_repeats) == runs_of(
        words, min_words, min_repeats
    )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (4, 3)])
def test_nested_and_overlapping_runs(limits, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PERIODS_PER_BLOCK", 97)
    rng, fibonacci = random.Random(1), [[0], [0, 1]]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    # The two halves of this sequence collide under polynomial hashing modulo 2**64.
    thue_morse = [i.bit_count() % 2 for i in range(8192)]
    for words in [
        fibonacci[-1],
        thue_morse,
        *(generate_nested_repeats(rng, 3) for _ in range(100)),
    ]:
        assert detect_runs(words, *limits) == runs_of(words, *limits)


@pytest.mark.parametrize("seed", range(20))
def test_grammar_has_no_repeated_pairs_and_reuses_every_rule(seed):
    words = [0, *generate_nested_repeats(random.Random(seed), 3)]
    grammar = Grammar(np.array(words))
    grammar.re_pair(np.arange(1, len(words)))
    rule_by_span = {
        (grammar.start[gap], grammar.end[gap]): grammar.rule[gap]
        for gap in np.flatnonzero(grammar.rule >= 0)
    }

    def get_pair_at(gap):
        return rule_by_span.get(
            (grammar.start[gap], gap), words[gap - 1]
        ), rule_by_span.get((gap, grammar.end[gap]), words[gap])

    rule_counts = Counter(
        (grammar.rule[gap], get_pair_at(gap))
        for gap in range(1, len(words))
        if grammar.rule[gap] >= 0
    )
    assert all(count >= 2 for count in rule_counts.values())
    assert (
        len({rule for rule, _ in rule_counts})
        == len({pair for _, pair in rule_counts})
        == len(rule_counts)
    )
    first_positions = {}
    for position, gap in enumerate(
        gap for gap in range(1, len(words)) if grammar.rule[gap] < 0
    ):
        assert position - first_positions.setdefault(get_pair_at(gap), position) <= 1


def test_re_pair_replaces_more_frequent_overlapping_pair():
    grammar = Grammar(np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2]))
    grammar.re_pair(np.arange(1, 10))
    spans = {
        gap: (grammar.start[gap], grammar.end[gap])
        for gap in range(1, 10)
        if grammar.rule[gap] >= 0
    }
    assert spans == {2: (1, 3), 6: (5, 7), 9: (8, 10), 1: (0, 3), 5: (4, 7)}


def test_collapse_keeps_one_period_and_surrounding_whitespace(spark):
    text = " Menu\n\nbuy now\tbuy now buy  now\nbuy now buy\n\nThe énd "
    (row,) = collapse_runs(documents(spark, [(1, text)])).collect()
    assert (row.text, row.n_words, row.n_dropped, row.runs) == (
        " Menu\n\nbuy now\n\nThe énd ",
        12,
        7,
        [(1, 9, 2)],
    )


def test_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(3)
    texts = [["a"] * 5] * 4 + [
        list(map(str, generate_nested_repeats(rng, 2))) for _ in range(200)
    ]
    docs = documents(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
        partitions=1,
    )
    for row in collapse_runs(docs).collect():
        assert row.runs == runs_of(texts[row.doc_id])
        assert row.text.split() == remove_repeated_words(texts[row.doc_id], row.runs)


def test_summaries_match_reference_on_sample_and_edge_case_rows(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")] + [
        (None, None),
        (-1, ""),
        (-2, " \t\n"),
        (-3, "x " * 6 + "y " * 6),
        (-3, "x " * 6 + "y " * 6),
        (-4, "x x x X x x x"),
        (-5, "a " * 9 + "\x1c\x85" * 9 + " 😀" * 7 + "\x0b\x00" * 6),
    ]
    expected = [
        summary_of(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(summarize_runs(documents(spark, rows)), expected)


def test_long_texts_are_scanned_without_truncation(spark):
    prefix = generate_text(1, 200_000)
    passage = generate_text(2, 30_000)
    docs = documents(
        spark, [(1, " ".join([prefix, *[passage] * 5])), (2, "no " * 200_000)]
    )
    first, second = sorted(collapse_runs(docs).collect())
    assert (first.runs, first.text) == (
        [(200_000, 150_000, 30_000)],
        f"{prefix} {passage}",
    )
    assert (second.runs, second.text) == ([(0, 200_000, 1)], "no ")


def test_handles_extra_columns_nulls_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [(1, None)]))
    result_df = collapse_runs(docs.selectExpr("*", "7 AS found", "8 AS runs"))
    assert_conflicting_columns_preserved(result_df.collect())
    assert result_df.select("text", "found", "runs").collect() == [(None, 7, [])]
    assert summarize_runs(documents(spark, [])).collect() == []


def test_plan_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        summarize_runs(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, []), min_repeats=1)
