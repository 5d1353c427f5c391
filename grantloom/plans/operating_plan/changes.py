"""Change detection between two tracker snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.aggregates import MONEY_TOTAL_TYPE
from grantloom.functions.logic import first_match
from grantloom.functions.text import format_list
from grantloom.operators.joins import repartition_by_keys
from grantloom.plans.operating_plan.status import TBD

# Line IDs are regenerated on every extract, so lines are matched across snapshots on this natural key.
LINE_KEY = ("operating_unit", "spsd_area", "account", "im_number")


def diff_trackers(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the lines that were added or removed, or whose awards or statuses changed.

    The trackers are unioned and aggregated together to avoid a join. Each plan line's amount is counted
    once regardless of lookup fan-out. Amount-only changes are not reported.
    """
    union_df = old_df.withColumn("side", F.lit("old")).unionByName(
        new_df.withColumn("side", F.lit("new"))
    )
    line_cols = (*LINE_KEY, "side", "line_id", "op_current")
    award = F.when(~F.col("tbd_flag").eqNullSafe(TBD), F.col("award_number")).alias(
        "award"
    )
    # Deduplicate with a hash aggregate first, because Spark sorts the input to collect_set and spills to disk.
    deduped_df = repartition_by_keys(
        union_df.select(*line_cols, award, "status_final").distinct(), LINE_KEY
    )
    plan_lines_df = deduped_df.groupBy(*line_cols).agg(
        F.collect_set("award").alias("awards"),
        F.collect_set("status_final").alias("statuses"),
    )
    list_aggs = {
        f"{side}_{name}": format_list(
            F.expr(
                f"sort_array(array_distinct(flatten(collect_set(IF(side = '{side}', {name}, NULL)))))"
            )
        )
        for name in ("awards", "statuses")
        for side in ("old", "new")
    }
    sum_aggs = {
        f"{side}_amount": F.expr(
            f"CAST(sum(IF(side = '{side}', op_current, NULL)) AS {MONEY_TOTAL_TYPE})"
        )
        for side in ("old", "new")
    }
    df = plan_lines_df.groupBy(*LINE_KEY).agg(
        F.expr("bool_and(side = 'new') AS is_added"),
        F.expr("bool_and(side = 'old') AS is_removed"),
        *(expr.alias(name) for name, expr in (list_aggs | sum_aggs).items()),
    )
    change_type = first_match(
        (F.col("is_added"), "added"),
        (F.col("is_removed"), "removed"),
        (F.expr("old_awards IS NULL AND new_awards IS NOT NULL"), "gained_award"),
        (F.expr("old_awards IS NOT NULL AND new_awards IS NULL"), "lost_award"),
        (F.expr("old_awards <> new_awards"), "award_changed"),
        (F.expr("old_statuses IS DISTINCT FROM new_statuses"), "status_changed"),
    )
    return df.select(
        *LINE_KEY, change_type.alias("change_type"), *list_aggs, *sum_aggs
    ).where("change_type IS NOT NULL")
