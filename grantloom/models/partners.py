"""Classify partners as local or international."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.logic import first_match, if_else
from grantloom.models.classifier import (
    NUM_HASH_FEATURES,
    TRAIN,
    TextClassifier,
    build_accuracy_report,
    data_split,
    weighted_mean_probability,
)
from grantloom.operators.joins import lookup
from grantloom.plans.budget.matrix import TBD_PARTNER
from grantloom.plans.lookups import read_tab
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.workspace import cached

SUGGESTIONS = "partner_type_suggestions"
LOCAL, INTERNATIONAL = "Local", "International"

_SELF_REPORTED_COLUMNS = ("partner_org_type", "is_indigenous_partner")


def build_partner_examples(budget: DataFrame, partner_types: DataFrame) -> DataFrame:
    """Return one example per partner and distinct combination of self-reported values in its budget lines.

    Each partner's sample weights sum to 1, so a large partner does not dominate the model. The label
    is the majority type among its classifications. One in five partners is held out for testing.
    """
    variants = (
        budget.where(F.col("partner_name") != TBD_PARTNER)
        .groupBy("partner_name", *_SELF_REPORTED_COLUMNS)
        .agg(F.count("*").alias("lines"), F.min("mechanism_id").alias("mechanism_id"))
    )
    partners = variants.groupBy("partner_name").agg(
        F.sum("lines").alias("all_lines"),
        F.expr("min(mechanism_id) % 5 = 0 AS held_out"),
    )
    vote_margin = F.count_if(F.col("partner_type") == LOCAL) - F.count_if(
        F.col("partner_type") == INTERNATIONAL
    )
    majority_type = first_match(
        (vote_margin > 0, LOCAL), (vote_margin < 0, INTERNATIONAL)
    )
    labels = (
        partner_types.distinct()
        .groupBy("partner_name")
        .agg(majority_type.alias("label"))
    )

    # Encode each self-reported value as one prefixed token so it cannot collide with a token from a partner name.
    tokens = (
        F.concat(F.lit(f"{name}_"), F.regexp_replace(name, r"\W", "_"))
        for name in _SELF_REPORTED_COLUMNS
    )
    return lookup(
        variants, lookup(partners, labels, ["partner_name"]), ["partner_name"]
    ).select(
        "partner_name",
        data_split("label", F.col("held_out")),
        "label",
        F.concat_ws(" ", "partner_name", *tokens).alias("text"),
        F.expr("lines / all_lines AS weight"),
    )


def suggest_partner_types(
    inputs: Inputs, store: TableStore, *, hash_width: int = NUM_HASH_FEATURES
) -> None:
    """Train a classifier on the manually maintained labels and publish a predicted type for every named partner."""
    examples = build_partner_examples(
        inputs.table("budget_lines"), read_tab(inputs, store, "partner_types")
    )
    with cached(examples):
        classifier = TextClassifier.train(
            examples.where(F.col("data_split") == TRAIN), hash_width
        )
        p_local = weighted_mean_probability(LOCAL)
        predicted_type = if_else(p_local >= 0.5, LOCAL, INTERNATIONAL)
        suggestions = (
            classifier.score(examples)
            .groupBy("partner_name", "data_split", F.col("label").alias("known_type"))
            .agg(predicted_type.alias("predicted_type"), p_local.alias("p_local"))
        )
        store.replace(SUGGESTIONS, suggestions)
    report = build_accuracy_report(
        store.read(SUGGESTIONS), "known_type", "predicted_type"
    )
    classifier.publish(store, SUGGESTIONS, report)
