"""Predict which planned mechanisms fund staffing or operations, supplementing the name-based rules."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import sole_value
from grantloom.functions.convert import to_integer
from grantloom.models.classifier import (
    NUM_HASH_FEATURES,
    TEST,
    TRAIN,
    TextClassifier,
    data_split,
    weighted_mean_probability,
)
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.grouping import count_by
from grantloom.operators.joins import lookup
from grantloom.plans.lookups import STATUSES, read_tab
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.workspace import cached

SUGGESTIONS = "staffing_suggestions"
YES, NO = "Yes", "No"


def build_narrative_examples(plan: DataFrame, status_history: DataFrame) -> DataFrame:
    """Return one example per distinct name and narrative of a mechanism in the current plan.

    Texts are scored individually and never concatenated, since a central mechanism can have an unbounded
    number of them. Each mechanism's sample weights sum to 1. The label comes from its historical
    statuses, provided they agree. One in five mechanisms is held out for testing.
    """
    current_lines = plan.where("plan_version = 'current'").select(
        to_integer("im_number").alias("im_number"),
        F.concat_ws(" ", "im_name", "im_narrative").alias("text"),
    )
    texts = drop_null_rows(current_lines, "im_number").distinct()
    labels = (
        status_history.where(F.col("staffing_or_operations").isin(YES, NO))
        .groupBy("im_number")
        .agg(sole_value("staffing_or_operations").alias("label"))
    )
    mechanisms = lookup(count_by(texts, ["im_number"], "texts"), labels, ["im_number"])
    return lookup(texts, mechanisms, ["im_number"]).select(
        "im_number",
        data_split("label", F.expr("im_number % 5 = 0")),
        "label",
        "text",
        F.expr("1 / texts AS weight"),
    )


def suggest_staffing(
    inputs: Inputs, store: TableStore, *, hash_width: int = NUM_HASH_FEATURES
) -> None:
    """Train a classifier on the historical statuses and publish each mechanism's staffing probability."""
    examples = build_narrative_examples(
        inputs.table("plan_lines"), read_tab(inputs, store, STATUSES)
    )
    with cached(examples):
        classifier = TextClassifier.train(
            examples.where(F.col("data_split") == TRAIN), hash_width
        )
        suggestions = (
            classifier.score(examples)
            .groupBy(
                "im_number",
                "data_split",
                (F.col("label") == YES).alias("known_staffing"),
            )
            .agg(weighted_mean_probability(YES).alias("p_staffing"))
        )
        store.replace(SUGGESTIONS, suggestions)
    classifier.publish(store, SUGGESTIONS, _build_auc_report(store.read(SUGGESTIONS)))


def _build_auc_report(suggestions: DataFrame) -> DataFrame:
    """Report the test set's row count and ROC AUC. The AUC is null unless both classes are present."""
    test_df = suggestions.where(F.col("data_split") == TEST)
    scored_df = test_df.selectExpr(
        "double(known_staffing) AS label", "p_staffing"
    ).dropna()
    auc = None
    if scored_df.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_staffing").evaluate(
            scored_df
        )
    return test_df.agg(
        F.count("*").alias("test_rows"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
