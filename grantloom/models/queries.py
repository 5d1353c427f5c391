"""Queries that train a model on a directory of input tables and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantloom.models import offices, partners, segments, staffing
from grantloom.trial import set_up_trial_run


def predict_subaward_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an office for every subaward description."""
    inputs, store = set_up_trial_run(spark, data_dir)
    offices.suggest_offices(inputs, store)
    return store.read(offices.SUGGESTIONS_TABLE)


def predict_partner_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each partner is local or international."""
    inputs, store = set_up_trial_run(spark, data_dir)
    partners.suggest_partner_types(inputs, store)
    return store.read(partners.SUGGESTIONS)


def predict_staffing_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each planned mechanism funds staffing or operations."""
    inputs, store = set_up_trial_run(spark, data_dir)
    staffing.suggest_staffing(inputs, store)
    return store.read(staffing.SUGGESTIONS)


def mechanism_area_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the funded mechanisms into five segments by spending profile."""
    inputs, store = set_up_trial_run(spark, data_dir)
    segments.segment_mechanisms(inputs, store)
    return store.read(segments.SEGMENTS_TABLE)
