import os
from pathlib import Path

import pytest

from finloom.sources.landing import Landing
from finloom.sources.location import Location
from finloom.sources.warehouse import Warehouse
from tests.support import create_local_session, get_planned_shuffles


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def uploads(tmp_path):
    """Create a landing directory whose name needs escaping in paths and glob patterns."""
    root = tmp_path / "up loads [1]+%"
    root.mkdir()
    return root


@pytest.fixture
def landing(spark, uploads):
    return Landing(spark, str(uploads))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "target"))


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the planned shuffles of each checkpoint and write, with auto-broadcast off to simulate large tables."""
    recorded_shuffles = []
    df_class = type(spark.range(0))

    def record_shuffles(method):
        return lambda df: recorded_shuffles.extend(get_planned_shuffles(df)) or method(
            df
        )

    monkeypatch.setattr(df_class, "checkpoint", record_shuffles(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(record_shuffles(df_class.write.fget))
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield recorded_shuffles
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
