"""Predict a subaward's office from its description."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.models.classifier import (
    NUM_HASH_FEATURES,
    TRAIN,
    TextClassifier,
    build_accuracy_report,
    data_split,
)
from grantloom.operators.filters import drop_null_rows
from grantloom.operators.reshape import stack
from grantloom.plans.subawards.baseline import read_assignments
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.workspace import cached

SUGGESTIONS_TABLE = "office_suggestions"

# Time-based split: descriptions first seen on or after this date are held out to test the model on newer data.
TEST_START_DATE = date(2022, 1, 1)


def build_office_examples(baseline: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each distinct description as ``text``, labelled with its most frequently assigned office."""
    descriptions = stack(
        baseline.selectExpr(
            "subaward_description AS text", "aor_office", "subaward_action_date"
        ),
        feed.selectExpr("subaward_description AS text"),
    )
    office_counts = (
        drop_null_rows(descriptions, "text")
        .groupBy("text", "aor_office")
        .agg(
            F.count("aor_office").alias("votes"),
            F.min("subaward_action_date").alias("first_seen"),
        )
    )
    return (
        office_counts.groupBy("text")
        .agg(
            F.expr("min(struct(-votes, aor_office)).aor_office AS label"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            "text", "label", data_split("label", F.col("first_seen") >= TEST_START_DATE)
        )
    )


def suggest_offices(
    inputs: Inputs, store: TableStore, *, hash_width: int = NUM_HASH_FEATURES
) -> None:
    """Train a classifier on the reviewed subawards and publish a predicted office for every description."""
    examples = build_office_examples(
        read_assignments(inputs, store), inputs.table("subawards")
    )
    with cached(examples):
        train_df = examples.where(F.col("data_split") == TRAIN).withColumn(
            "weight", F.lit(1.0)
        )
        classifier = TextClassifier.train(train_df, hash_width)
        suggestions = classifier.score(examples).selectExpr(
            "text AS subaward_description",
            "data_split",
            "label AS known_office",
            "predicted AS predicted_office",
            "probabilities[predicted] AS confidence",
        )
        store.replace(SUGGESTIONS_TABLE, suggestions)
    report = build_accuracy_report(
        store.read(SUGGESTIONS_TABLE), "known_office", "predicted_office"
    )
    classifier.publish(store, SUGGESTIONS_TABLE, report)
