"""Check that every query with a SQL definition matches DuckDB's result and has a scalable physical plan."""

import re

import pytest

from finloom.cli import QUERIES
from finloom.plans.definitions import SQL_FOLDER, load_sql_definition
from tests.support import assert_matches_sql


@pytest.fixture
def explaining(spark, monkeypatch):
    """Print the plan before each checkpoint or write, since materialization truncates the final plan's lineage."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or write(df))
    )


@pytest.mark.usefixtures("explaining")
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]
)
def test_query_matches_sql_definition(spark, data_dir, capsys, name):
    result = QUERIES[name](spark, data_dir)
    result.explain()
    plans = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert "EvalPython" not in plans.rpartition("== Physical Plan ==")[2]
    assert not re.search(r"\bSort .*\n.*Exchange SinglePartition", plans)
    assert not re.search(r"(?:Aggregate\(|\bSort ).*\btext#", plans)
    assert_matches_sql(result, load_sql_definition(name), data_dir)
