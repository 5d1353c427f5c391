import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby

import pytest

from grantloom.llm import queries
from grantloom.llm.mixing import (
    count_systematic_copies,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_rows,
    spark_hash,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight int")


def brute_force_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        size_per_weight = Fraction(
            remaining_budget, sum(weights[source] for source in sizes.keys() - capped)
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped
                    else size_per_weight * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def assert_on_target(plan, weights):
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    for source, target in brute_force_targets(sizes, weights).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(
    spark, without_broadcasts
):
    counts = {"hot": 900, "big": 300, "small": 60, "tiny": 5}
    weights = {"hot": 1, "big": 1, "small": 1, "tiny": 20}
    rows = [
        (n, generate_text(n, 1 + n * n % 97), source)
        for source, count in counts.items()
        for n in range(count)
    ]
    plan = plan_mix(
        documents(spark, rows), make_weights_df(spark, list(weights.items()))
    ).collect()
    assert_on_target(plan, weights)
    assert {row.copies for row in plan if row.source in ("small", "tiny")} == {3}


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, "equal sizes", "a") for n in range(200)]
    weights = make_weights_df(spark, [("a", 1)])

    def sample_doc_ids(partitions, seed):
        mixed = mix_sources(
            documents(spark, rows, partitions), weights, budget=0.25, seed=seed
        )
        return sorted(row.doc_id for row in mixed.collect())

    baseline_ids = sample_doc_ids(1, seed=0)
    assert len(baseline_ids) == 50 and baseline_ids == sample_doc_ids(
        9, seed=0
    ) != sample_doc_ids(1, seed=1)


def test_edge_case_rows(spark):
    rows = [
        (1, "one two", None),
        (1, "one two", None),
        (None, "three four five", None),
        (2, None, "empty"),
        (3, "", "empty"),
        (4, generate_text(1, 100_000), "unweighted"),
        (1, "one two", "negative"),
    ]
    weights = make_weights_df(
        spark,
        [
            (None, 1),
            (None, 2),
            ("empty", 5),
            ("negative", -1),
            ("absent", 9),
            ("empty", None),
        ],
    )
    mixed = mix_sources(
        with_conflicting_columns(documents(spark, rows)), weights
    ).collect()
    expected = [(1, None, n + 1) for n in range(6)] + [
        (None, None, n + 1) for n in range(3)
    ]
    assert_same_rows([(row.doc_id, row.source, row.copy_no) for row in mixed], expected)
    assert_conflicting_columns_preserved(mixed)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "x", source) for source in ("b", None, "\U0001f600", "B", "ａ", "b")],
    )
    sorted_sources = ("B", "b", "ａ", "\U0001f600", None)
    assert_same_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        zip(sorted_sources, cycle((5.0, 2.0, 1.0))),
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def test_query_meets_source_targets(spark, sample):
    docs = read_rows(sample, "documents")
    plan = queries.source_mix(spark, sample).collect()
    sizes = [
        (doc["doc_id"], len(re.findall("[^\x20\x09-\x0d]+", doc["text"] or "")))
        for doc in docs
    ]
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes)
    sources = sorted(
        {doc["source"] for doc in docs}, key=lambda source: (source is None, source)
    )
    assert_on_target(plan, dict(zip(sources, cycle((5, 2, 1)))))
    assert all(row.taken == row.copies * row.size for row in plan)


def test_cumulative_rate_just_below_integer_is_not_double_counted(spark):
    df = spark.range(4).selectExpr("id", "1D / 3 AS rate", "0 AS offset")
    copies = df.select(
        count_systematic_copies(df["id"], df["rate"], df["offset"])
    ).collect()
    assert [row[0] for row in copies] == [0, 0, 0, 1]


def test_copies_match_systematic_sampling_reference(spark, data_root):
    sort_keys, sizes = [], Counter()
    for doc in read_rows(data_root / "sf0.01", "documents"):
        size = len(doc["text"].encode().split())
        content_hash = spark_hash("iss", 0, doc["source"], doc["text"])
        sort_keys.append(
            (
                doc["source"],
                size,
                spark_hash("iqq", 0, doc["doc_id"], content_hash),
                doc["doc_id"],
            )
        )
        sizes[doc["source"]] += size
    targets = brute_force_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))
    expected = []
    for source, source_keys in groupby(
        sorted(sort_keys), key=lambda sort_key: sort_key[0]
    ):
        total = Fraction(spark_hash("is", 0, source) % 2**30, 2**30)
        for *_, doc_id in source_keys:
            prev_total = total
            total = total + Fraction(targets[source], sizes[source])
            expected.append((doc_id, math.floor(total) - math.floor(prev_total)))
    assert_same_rows(
        queries.source_mix(spark, str(data_root / "sf0.01")).select("doc_id", "copies"),
        expected,
    )
