"""Cluster mechanisms by the distribution of their funding across budget areas."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.errors import DataQualityError
from grantloom.functions.aggregates import MONEY_TOTAL_TYPE
from grantloom.operators.filters import drop_null_rows
from grantloom.plans.budget.matrix import AREA_COLUMNS, filter_report_lines
from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs
from grantloom.workspace import cached, materialize

SEGMENTS_TABLE = "mechanism_segments"
SEGMENT_PROFILES_TABLE = "segment_profiles"


def build_area_profiles(budget: DataFrame) -> DataFrame:
    """Return each mechanism's total of positive area amounts and each area's share of that total."""
    area_sums = (F.expr(f"sum(greatest({area}, 0)) AS {area}") for area in AREA_COLUMNS)
    # Whole cents are exact as doubles, so mechanisms with proportional amounts get identical profiles.
    area_shares = (
        f"double({area} * 100) / double(area_total * 100)" for area in AREA_COLUMNS
    )
    return (
        drop_null_rows(filter_report_lines(budget), "mechanism_id")
        .groupBy("mechanism_id")
        .agg(*area_sums)
        .selectExpr(
            "*", f"CAST({' + '.join(AREA_COLUMNS)} AS {MONEY_TOTAL_TYPE}) AS area_total"
        )
        .where("area_total > 0")
        .selectExpr(
            "mechanism_id", "area_total", f"array({', '.join(area_shares)}) AS profile"
        )
    )


def segment_mechanisms(
    inputs: Inputs, store: TableStore, *, segments: int = 5, patience: int = 1000
) -> None:
    """Cluster the profiles with k-means and publish the centroids and each mechanism's distance to its centroid.

    If k-means does not converge within ``patience`` iterations, raise :class:`DataQualityError` and publish nothing.
    """
    clustered = _cluster_profiles(
        materialize(build_area_profiles(inputs.table("budget_lines"))),
        segments,
        patience,
    )
    means = (
        F.expr(f"avg(profile[{index}]) AS {area}")
        for index, area in enumerate(AREA_COLUMNS)
    )
    store.replace(
        SEGMENT_PROFILES_TABLE,
        clustered.groupBy("segment").agg(F.count("*").alias("mechanisms"), *means),
    )

    squared_distance = " + ".join(
        f"pow(profile[{index}] - {area}, 2)" for index, area in enumerate(AREA_COLUMNS)
    )
    joined = clustered.join(store.read(SEGMENT_PROFILES_TABLE), "segment")
    store.replace(
        SEGMENTS_TABLE,
        joined.selectExpr(
            "mechanism_id",
            "area_total",
            "segment",
            f"sqrt({squared_distance}) AS distance",
        ),
    )


def _cluster_profiles(profiles: DataFrame, segments: int, patience: int) -> DataFrame:
    """Assign a ``segment`` to each profile. Identical profiles are fitted as one point, weighted by their count."""
    features = array_to_vector(F.col("profile"))
    points = profiles.groupBy("profile").count().withColumn("features", features)
    with cached(points):
        # Spark's k-means fails unless it starts from k distinct points, and each initialization step adds one.
        k = min(segments, points.count())
        if k < 2:
            return profiles.withColumn("segment", F.lit(0))
        k_means = KMeans(
            k=k,
            initSteps=k - 1,
            maxIter=patience + 1,
            seed=1,
            weightCol="count",
            predictionCol="segment",
        )
        model = k_means.fit(points)
    if model.summary.numIter > patience:
        raise DataQualityError(
            f"the segments had not settled after {patience} iterations"
        )
    return model.transform(profiles.withColumn("features", features))
