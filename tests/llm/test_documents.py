import pytest
from pyspark.sql import functions as F

from grantloom.llm.documents import select_with_key, flatten_doc, join_results
from grantloom.workspace import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings

FLAGGED_ROWS = [(None, "no id"), (1, None), (2, "twice"), (3, "one of two texts")]
ROWS = [
    *FLAGGED_ROWS,
    (2, "twice"),
    (3, "the other"),
    (None, ""),
    *((n, generate_text(n, 5)) for n in range(4, 2_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(with_conflicting_columns(documents(spark, ROWS)))


def make_findings_df(spark, rows):
    return materialize(
        select_with_key(documents(spark, rows), F.lit(True).alias("found")).distinct()
    )


def count_shuffled_documents(plan):
    """Sum the shuffle records written by the exchanges in an executed plan that carry the ``doc`` column."""
    children = plan.children()
    child_total = sum(
        count_shuffled_documents(children.apply(index))
        for index in range(children.size())
    )
    shuffles_docs = (
        plan.nodeName() == "Exchange" and "doc" in plan.schema().fieldNames()
    )
    return child_total + (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_docs else 0
    )


@pytest.mark.parametrize(
    "flagged", [FLAGGED_ROWS, ROWS[:1_500], []], ids=["few", "most", "none"]
)
def test_findings_join_to_matching_rows_without_broadcast(
    spark, docs, without_broadcasts, flagged
):
    findings = make_findings_df(spark, flagged)
    result = flatten_doc(
        join_results(docs, findings), found=F.isnotnull("found")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.found) for row in result],
        [(*row, row in flagged) for row in ROWS],
    )
    assert_conflicting_columns_preserved(result)
    for how, expect_flagged in (("inner", True), ("left_anti", False)):
        filtered = flatten_doc(join_results(docs, findings, how)).select(
            "doc_id", "text"
        )
        assert_same_rows(
            filtered, [row for row in ROWS if (row in flagged) == expect_flagged]
        )


def test_documents_without_findings_bypass_shuffle(spark, docs, without_broadcasts):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_results(docs, make_findings_df(spark, ROWS[:100]))
        assert len(joined.collect()) == len(ROWS)
    assert (
        100
        <= count_shuffled_documents(joined._jdf.queryExecution().executedPlan())
        < 130
    )
