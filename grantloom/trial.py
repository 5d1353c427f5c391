"""Trial runs, which let a query preview a job's output without writing to a production store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from grantloom.sinks.store import TableStore
from grantloom.sources.tables import Inputs

# A fixed run date keeps the results of trial runs reproducible.
TRIAL_DATE = date(2023, 7, 3)


def set_up_trial_run(spark: SparkSession, data_dir: str) -> tuple[Inputs, TableStore]:
    """Return the inputs in ``data_dir`` and an empty scratch store in the cluster's shared folder."""
    return Inputs(spark, data_dir), TableStore.scratch(spark)
