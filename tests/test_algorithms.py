"""Compare the distributed algorithms with naive single-machine implementations on generated input."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.operators import graph, joins, ordering, spelling
from grantloom.plans.subawards import queries as subawards
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, connect
from tests.support.settings import spark_settings

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
keys = st.tuples(
    st.sampled_from([None, "", "a", "A", "a "]), st.sampled_from([None, 0, 1])
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones do."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


def tiers(edges, root):
    visited, frontier = {root: (0, None)}, {root}
    for depth in itertools.count(1):
        out_edges = sorted(
            (source, target) for source, target in edges if source in frontier
        )
        frontier = {target for _, target in out_edges} - visited.keys()
        if not frontier:
            return [
                (node, *depth_and_parent) for node, depth_and_parent in visited.items()
            ]
        for source, target in out_edges:
            visited.setdefault(target, (depth, source))


@few_examples
@given(st.lists(keys, min_size=3, max_size=12), st.lists(keys, max_size=12))
def test_joins_match_nested_loop_joins(spark, left, right):
    schema = {"k": "string", "n": "int"}
    left_df = make_df(spark, schema, left).repartition(3)
    right_df = make_df(
        spark,
        {**schema, "v": "int"},
        [(*key, index) for index, key in enumerate(right)],
    )
    matches = [
        (*key, v)
        for key in left
        for v in [i for i, k in enumerate(right) if k == key] or [None]
    ]
    assert_same_rows(joins.lookup(left_df, right_df), matches)
    assert_same_rows(
        joins.anti_join(left_df, right_df), [key for key in left if key not in right]
    )
    assert_same_rows(
        joins.semi_join(left_df, right_df), [key for key in left if key in right]
    )


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    rows = [
        (None if i % 9 == 0 else "hot" if i % 3 == 0 else f"k{i % 50}", i)
        for i in range(3000)
    ]
    numbered_df = ordering.number_rows(
        make_df(spark, {"k": "string", "i": "int"}, rows), ["k", "i"], "n"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, 1)])


def test_medians_are_exact_when_a_group_spans_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(ordering, "_BLOCK_ROWS", 64)
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", f"k{i % 90}"]), rng.randrange(20), i)
        for i in range(2000)
    ]
    groups = defaultdict(list)
    for key, value, _ in rows:
        groups[key].append(value)
    df = make_df(spark, {"k": "string", "v": "int", "i": "int"}, rows)
    expected = [
        (k, v, i, sorted(groups[k])[(len(groups[k]) - 1) // 2], len(groups[k]))
        for k, v, i in rows
    ]
    assert_same_rows(
        ordering.with_group_median(df, ["k"], "v", median="m", size="n"), expected
    )


def test_fuzzy_matching_agrees_with_pairwise_edit_distance(spark):
    rng = random.Random(2)
    short_forms = [
        "".join(letters)
        for size in range(5)
        for letters in itertools.product("aé€😀", repeat=size)
    ]
    long_forms = ["x" * 70 + suffix for suffix in ("", "x", "é", "è", "éé", "xy")]
    known_rows = [
        (f"known {i}", form)
        for i, form in enumerate(rng.choices(short_forms, k=120) + long_forms[:3])
    ]
    new_rows = [
        (f"new {i}", form)
        for i, form in enumerate(
            short_forms + short_forms[:5] + long_forms + ["unlike any"]
        )
    ]
    expected = []
    for name, form in new_rows:
        matches = sorted(
            (distance, known_name)
            for known_name, known_form in known_rows
            if (distance := edit_distance(form, known_form)) <= 1
        )
        expected.append(
            (name, *(matches[0][::-1] if matches else (None, None)), len(matches))
        )
    schema = {"name": "string", "form": "string"}
    assert_same_rows(
        spelling.match_within_one_edit(
            make_df(spark, schema, new_rows), make_df(spark, schema, known_rows)
        ),
        expected,
    )


def test_connected_components_on_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(rng.sample(range(300, 600), 300)),
        *((999, leaf) for leaf in range(600, 1000)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edges_df = make_df(
        spark, {"a": "int", "b": "int"}, [*edges, (5, None), (None, None)]
    )
    assert_same_rows(graph.connected_components(edges_df, "a", "b"), expected)


def test_breadth_first_search_handles_cycles_and_ties(spark):
    rng = random.Random(4)
    edges = [
        (0, 1),
        (1, 0),
        (0, 0),
        *((rng.randrange(60), rng.randrange(60)) for _ in range(130)),
    ]
    edges_df = make_df(spark, {"a": "int", "b": "int"}, edges)
    root_df = make_df(spark, {"root": "int"}, [(0,)])
    assert_same_rows(
        graph.breadth_first_search(edges_df, "a", "b", root_df), tiers(edges, 0)
    )


def test_subaward_chain_reach_matches_reference_bfs(spark, sample):
    with connect(sample) as connection:
        pairs = connection.sql(
            "SELECT DISTINCT vendor_name, subawardee_name FROM subawards"
        ).fetchall()
    edges = [pair for pair in pairs if None not in pair and pair[0] != pair[1]]
    _, root = min(
        (-count, vendor)
        for vendor, count in Counter(vendor for vendor, _ in edges).items()
    )
    assert_same_rows(subawards.subaward_chain_reach(spark, sample), tiers(edges, root))
