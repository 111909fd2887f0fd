import pytest
from pyspark.sql.functions import count

from finloom.operators import joins

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still exercise partition boundaries."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Treat every lookup as too large to broadcast, as it would be on a large corpus."""
    monkeypatch.setattr(
        joins, "total_bytes", lambda df: count("*") + joins.BROADCAST_BYTES + 1
    )
