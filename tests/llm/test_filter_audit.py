import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantloom.llm import filter_audit
from grantloom.llm.filter_audit import (
    audit_filters,
    compute_removal_steps,
    flag_quality_failures,
)
from grantloom.llm.queries import filter_interactions
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def get_failed_filters(docs):
    """Yield the set of filters (A-E) that each document fails, evaluating each filter independently."""
    ids_by_text = defaultdict(list)
    for doc in docs:
        ids_by_text[doc["text"] or ""].append(doc["doc_id"])
    for doc in docs:
        text = doc["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        conditions = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": doc["doc_id"] is not None
            and any(
                other_id is not None and other_id < doc["doc_id"]
                for other_id in ids_by_text[text]
            ),
        }
        yield {name for name, fails in conditions.items() if fails}


def simulate_filter_orders(rows, orders):
    """Apply the filters in each order to ``(failed filters, losses)`` rows and return per-step statistics."""
    steps, shapley = [], Counter()
    for order in orders:
        remaining, already_removed = rows, []
        for step, name in enumerate(order, 1):
            removed = [row for row in remaining if name in row[0]]
            remaining = [row for row in remaining if name not in row[0]]
            redundant = sum(name in row[0] for row in already_removed)
            unique = sum(row[0] == {name} for row in rows)
            losses = [
                sum(row[1][index] for row in removed)
                for index in range(len(rows[0][1]))
            ]
            steps.append(
                (
                    order,
                    step,
                    name,
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *losses,
                )
            )
            already_removed, shapley[name] = already_removed + removed, shapley[
                name
            ] + len(removed)
    return [(*step, shapley[step[2]]) for step in steps]


def expected_interactions(folder):
    docs = read_rows(folder, "documents")
    labels = read_rows(folder, "labels")
    rows_by_source = defaultdict(list)
    good_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[name] == 1} - {None}
        for name in ("quality", "toxic")
    )
    for doc, failed_filters in zip(docs, get_failed_filters(docs)):
        rows_by_source[doc["source"] or ""].append(
            (failed_filters, (doc["doc_id"] in good_ids, doc["doc_id"] in toxic_ids))
        )
    return [
        (source, "".join(order), step, *counts)
        for source, rows in rows_by_source.items()
        for order, step, _, *counts in simulate_filter_orders(
            rows, permutations("ABCDE")
        )
    ]


def test_query_matches_simulation_of_all_filter_orders(spark, sample):
    audit = filter_interactions(spark, sample)
    count_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    ]
    assert audit.dtypes == [
        ("part", "string"),
        ("filter_order", "string"),
        ("step", "int"),
    ] + [(name, "bigint") for name in count_columns]
    assert_same_rows(audit, expected_interactions(sample))


def test_handles_edge_cases_and_threshold_boundaries(
    spark, tmp_path, without_broadcasts
):
    clean_text = generate_text(1, 50)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, clean_text, "a"),
        (3, clean_text, "a"),
        (None, clean_text, "a"),
        (4, clean_text, "b"),
        (5, generate_text(2, 49) + " joined", "b"),
        (6, " ".join([*map(str, range(65)), *["0"] * 35]), "b"),
        (7, " ".join([*map(str, range(64)), *["0"] * 36]), "b"),
        (8, "A" + "😀" * 19, "c"),
        (9, "A" + "😀" * 17 + "É", "c"),
        (10, generate_text(3, 300_000, 10**9) + " |", "c"),
        *((doc_id, "One hot copy", "hot") for doc_id in range(100, 400)),
    ]
    with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS words", "2 AS good", "3 AS mask"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        (1, 1, None),
        (4, 0, 1),
        (4, 1, 0),
        (None, 1, 1),
        (10, None, 1),
        (999, 1, 1),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        filter_interactions(spark, str(tmp_path)), expected_interactions(tmp_path)
    )


def test_empty_input_returns_no_rows(spark):
    flagged = flag_quality_failures(documents(spark, []))
    assert (
        audit_filters(flagged, {"short": F.col("short")}, F.col("source")).collect()
        == []
    )


def test_supports_many_filters_with_custom_orders_and_weighted_losses(
    spark, monkeypatch
):
    monkeypatch.setattr(filter_audit, "_CELLS_PER_BLOCK", 50)
    rng = random.Random(2)
    names = [f"rule {number}" for number in range(12)]
    orders = [tuple(rng.sample(names, 12)) for _ in range(7)]
    rows = [
        (set(rng.sample(names, rng.randrange(4))), (rng.randrange(2**52),))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(sorted(failed) or None, size) for failed, (size,) in rows],
        "f array<string>, n long",
    )
    filters = {name: F.array_contains("f", name) for name in names}
    audit = audit_filters(
        df, filters, F.lit(None), losses={"bytes lost": F.col("n")}, orders=orders
    )
    assert_same_rows(
        [(row.part, tuple(row.filter_order), *row[2:]) for row in audit.collect()],
        [(None, *step) for step in simulate_filter_orders(rows, orders)],
    )


def test_removal_step_is_first_failed_filter():
    failure_masks = np.array(
        [[False, False, False], [True, False, True], [False, True, False]]
    )
    assert compute_removal_steps(
        failure_masks, np.array([[0, 1, 2], [1, 2, 0]])
    ).tolist() == [[3, 3], [0, 1], [1, 0]]


@pytest.mark.parametrize(
    ("count", "options"),
    [
        (0, {}),
        (9, {}),
        (2, {"orders": []}),
        (2, {"orders": ["00"]}),
        (2, {"losses": {"kept": None}}),
    ],
)
def test_rejects_invalid_arguments(spark, count, options):
    with pytest.raises(ValueError):
        audit_filters(
            spark.range(1),
            {str(n): F.lit(True) for n in range(count)},
            F.lit(""),
            **options,
        )
