"""Test the general-purpose operators against plain Python results on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, desc, sha2, spark_partition_id

from finloom.operators import expectations, joins, ordering, versions
from finloom.operators.components import connected_components
from tests.support import assert_rows_equal, make_df, rows, utc


def test_rows_are_numbered_across_partitions(spark):
    unsorted_df = spark.range(300_000).select(
        sha2(col("id").cast("string"), 256).alias("key")
    )
    numbered_df = ordering.number_rows(unsorted_df, [desc("key")])
    assert numbered_df.rdd.getNumPartitions() > 1
    keys, row_numbers = zip(*rows(numbered_df))
    assert row_numbers == tuple(range(1, 300_001))
    assert list(keys) == sorted(keys, reverse=True)
    assert rows(ordering.number_rows(unsorted_df.limit(0), ["key"])) == []


def test_ties_share_rank_and_nulls_are_unranked(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", 5), ("b", 9), ("c", 5), ("d", None), ("e", 1)],
    )
    ranked_df = ordering.rank_descending(df, "value", "key", "rank")
    assert dict(rows(ranked_df, "key", "rank")) == {
        "b": 1,
        "a": 2,
        "c": 2,
        "e": 4,
        "d": None,
    }


def test_with_previous_lags_within_each_key(spark):
    df = make_df(
        spark,
        "key string, at int, value int",
        [("a", 2, 20), ("b", 1, 7), ("a", None, 5), ("a", 3, 30)],
    )
    lagged_df = ordering.with_previous(df, ["key"], ["at"], "value", "before")
    assert dict(rows(lagged_df, "value", "before")) == {5: None, 20: 5, 30: 20, 7: None}


@pytest.mark.parametrize("limit", [3, 1_200])
def test_returns_top_n_rows_per_key(spark, limit):
    df = spark.range(9_000).withColumn("key", col("id") < 100)
    top_df = ordering.top_per_key(df, ["key"], [desc("id")], limit, "place")
    expected = [(99 - i, True, i + 1) for i in range(min(limit, 100))]
    assert_rows_equal(
        top_df, expected + [(8_999 - i, False, i + 1) for i in range(limit)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    choice = random.Random(1).choice
    left_df = make_df(
        spark,
        "key int, a int",
        [(choice([0, 0, 0, 1, 2, 3, None]), n // 2) for n in range(200)],
    )
    right_df = make_df(
        spark,
        "key int, b int",
        [(choice([0, 0, 1, 1, 1, 4, None]), n // 2) for n in range(90)],
    )
    assert_rows_equal(
        joins.salted_join(left_df, right_df, ["key"], how),
        rows(left_df.join(right_df, "key", how)),
    )


@pytest.mark.parametrize(("lefts", "rights"), [(3_000, 5), (5, 3_000)])
def test_salted_join_distributes_hot_key_across_partitions(spark, lefts, rights):
    left_df = make_df(spark, "key string, a int", [("hot", n) for n in range(lefts)])
    right_df = make_df(spark, "key string, b int", [("hot", n) for n in range(rights)])
    partition_sizes = Counter(
        rows(joins.salted_join(left_df, right_df, ["key"]).select(spark_partition_id()))
    )
    assert sum(partition_sizes.values()) == lefts * rights
    assert max(partition_sizes.values()) < lefts * rights / 2


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_limit(spark, capsys, limit, strategy):
    facts_df = make_df(
        spark,
        "key string, n int",
        [("hot", n) for n in range(50)] + [("unknown", 0), (None, 1)],
    )
    joined_df = joins.lookup_join(
        facts_df,
        make_df(spark, "key string, name string", [("hot", "H"), (None, "N")]),
        ["key"],
        "left",
        limit,
    )
    assert_rows_equal(
        joined_df,
        [("hot", n, "H") for n in range(50)] + [("unknown", 0, None), (None, 1, None)],
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out


def test_upsert_prefers_update_on_tie_and_ignores_stale_updates(spark):
    schema = "key string, version int, value string"
    target_df = make_df(
        spark, schema, [("tie", 1, "z"), ("stale", 2, "kept"), (None, None, "old")]
    )
    updates_df = make_df(
        spark,
        schema,
        [("tie", 1, "a"), ("stale", 1, "late"), (None, 0, "new"), ("fresh", None, "x")]
        * 2,
    )
    expected = [
        ("tie", 1, "a"),
        ("stale", 2, "kept"),
        (None, 0, "new"),
        ("fresh", None, "x"),
    ]
    merged_df = versions.upsert(target_df, updates_df, ["key"], ["version"])
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(
        versions.upsert(merged_df, updates_df, ["key"], ["version"]), expected
    )


def test_table_changes_match_snapshot_diff(spark):
    rng = random.Random(2)
    before, after = (
        {key: rng.choice([None, 1, 2]) for key in rng.sample([None, *range(30)], 24)}
        for _ in range(2)
    )
    snapshot_dfs = (
        make_df(spark, "key int, value int", snapshot.items())
        for snapshot in (before, after)
    )
    changes = rows(versions.table_changes(*snapshot_dfs, ["key"]))
    removed = {
        (key, value)
        for key, change_type, value in changes
        if change_type in ("delete", "update_before")
    }
    added = {
        (key, value)
        for key, change_type, value in changes
        if change_type in ("insert", "update_after")
    }
    assert removed == before.items() - after.items()
    assert added == after.items() - before.items()
    assert {
        key for key, change_type, _ in changes if change_type == "insert"
    } == after.keys() - before.keys()


@pytest.mark.parametrize("length", [60, 40_000])
def test_connected_components_handles_long_chains(spark, length):
    edges = (
        [(n, n + 1) for n in range(length)]
        + [(-1, n) for n in range(-20, -1)]
        + [(-99, -99), (5, 4)]
    )
    components = dict(
        rows(
            connected_components(
                make_df(spark, "a int, b int", edges), edges_per_task=4_000
            )
        )
    )
    assert components.keys() == set(range(-20, length + 1))
    assert (
        len({components[n] for n in range(length + 1)})
        == len({components[n] for n in range(-20, 0)})
        == 1
    )
    assert components[0] != components[-1]


def test_null_predicate_fails_expectation(spark):
    df = make_df(spark, "x int", [(5,), (-1,), (None,), (50,)])
    rules = {"positive": "x > 0", "small": col("x") < 10}
    drop_metrics = Observation()
    assert expectations.expect_or_drop(df, rules, drop_metrics).collect() == [(5,)]
    assert drop_metrics.get == {"positive": 2, "small": 2}
    assert rows(df.select(expectations.first_failed_rule(rules))) == [
        (None,),
        ("positive",),
        ("positive",),
        ("small",),
    ]
    assert_rows_equal(
        expectations.expectation_report(df, rules),
        [("positive", 2, 2, 0.5), ("small", 2, 2, 0.5)],
    )
    assert_rows_equal(
        expectations.expectation_report(df.limit(0), {"any": "true"}),
        [("any", 0, 0, None)],
    )


def test_adds_lineage_columns(spark):
    result_df = expectations.add_lineage_columns(
        make_df(spark, "x int", [(1,)]), "budget folder", "sync", utc(2025, 1, 2)
    )
    assert rows(result_df) == [(1, "budget folder", utc(2025, 1, 2), "sync")]
