import pytest

from grantloom.llm import joins
from tests.support.settings import spark_settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a large corpus, where most tables exceed the broadcast threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
