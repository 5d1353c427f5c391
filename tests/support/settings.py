"""Context managers that temporarily override Spark or table store behaviour in a test."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from grantloom.filesystem import HadoopPath


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(table, version=None, *, after=False):
    """Inject a failure just before or after a table version is committed, and assert that the job raises it."""
    original_create_text = HadoopPath.create_text

    def failing_create_text(folder, name, text):
        should_fail = folder.path.endswith(f"/{table}/_versions") and version in (
            None,
            int(name.split(".")[0]),
        )
        if after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopPath, "create_text", failing_create_text)
        yield


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs started inside the ``with`` block."""
    sc, job_group_id = spark.sparkContext, uuid4().hex

    def count_jobs():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield count_jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
