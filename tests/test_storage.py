from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from finloom.jobs.maintenance import rewrite_clustered
from finloom.operators.versions import add_totals, replace_rows
from finloom.sources import incremental
from finloom.sources.incremental import AppendTable, DailyAppendTable, MergeTable
from finloom.sources.location import Journal
from finloom.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, make_df, rows

ADD_TOTALS_BY_KEY = partial(add_totals, keys=["key"])


def totals(spark, *records):
    return make_df(spark, "key string, total bigint", records)


def test_replace_overwrites_schema_and_retains_previous_version(spark, warehouse):
    warehouse.replace("t", totals(spark, ("a", 1)))
    original_folder = warehouse.table_folder("t")
    assert rows(warehouse.replace("t", make_df(spark, "`odd name.x` int", [(7,)]))) == [
        (7,)
    ]
    assert warehouse.superseded_folders("t") == [original_folder.path]
    assert original_folder.exists()


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_replacing_managed_table_preserves_old_and_new_rows(
    spark, warehouse, partition_by
):
    old_rows = [("a/b", 1), (None, 2)]
    totals(spark, *old_rows).write.partitionBy(*partition_by).saveAsTable(
        f"{warehouse.schema}.t"
    )
    assert warehouse.replace("t", spark.range(7)).count() == 7
    assert warehouse.table_names() == ["t"]
    (superseded_path,) = warehouse.superseded_folders("t")
    assert_rows_equal(
        spark.read.parquet(superseded_path).select("key", "total"), old_rows
    )


def test_managed_table_is_rewritten_in_place(spark, warehouse):
    spark.range(500).write.saveAsTable(f"{warehouse.schema}.t")
    for _ in range(2):
        assert_rows_equal(
            rewrite_clustered(warehouse.table_folder("t"), warehouse, "t", ["id"]),
            zip(range(500)),
        )


@pytest.mark.parametrize(
    "statement", ["RENAME TO", "SET LOCATION", "DROP TABLE", "CREATE TABLE"]
)
def test_failure_at_any_catalog_step_leaves_readable_version(
    spark, warehouse, monkeypatch, statement
):
    def failing_sql(query):
        if statement in query:
            raise OSError("stopped")
        return original_sql(query)

    original_sql = spark.sql
    spark.range(5).write.saveAsTable(f"{warehouse.schema}.t")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(spark, "sql", failing_sql)
        warehouse.replace("t", spark.range(7))
    reopened = Warehouse(spark, warehouse.schema.strip("`"), warehouse.folder.path)
    assert reopened.table("t").count() == (5 if statement == "RENAME TO" else 7)


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("t", totals(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "t", spark.range(3).select(raise_error("stopped").cast("int").alias("x"))
        )
    assert rows(warehouse.table("t")) == [("a", 1)]


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    warehouse_dir = str(tmp_path / "it's a lake")
    Warehouse(spark, "first_session", warehouse_dir).replace(
        "t", totals(spark, ("a", 1), ("b", 2)), ["key"]
    )
    assert_rows_equal(
        Warehouse(spark, "second_session", warehouse_dir)
        .table("t")
        .select("key", "total"),
        [("a", 1), ("b", 2)],
    )


def test_inventory_reports_corrupt_table_and_continues(spark, warehouse):
    warehouse.replace_all(
        {"sound": totals(spark, ("a", 1)), "broken": totals(spark, ("a", 1))}
    )
    for file in Path(warehouse.table_folder("broken").path.removeprefix("file:")).glob(
        "*.parquet"
    ):
        file.write_text("made-up damage")
    corrupt_entry, valid_entry = rows(warehouse.inventory())
    assert valid_entry == ("sound", 1, None)
    assert corrupt_entry[:2] == ("broken", None)
    assert corrupt_entry[2]


def test_journal_returns_latest_record(folder):
    for i in range(20):
        assert Journal(folder).latest() == ({"n": i - 1} if i else None)
        Journal(folder).append({"n": i})
    assert Journal(folder).last(2) == [{"n": 18}, {"n": 19}]


def test_append_is_idempotent_per_batch(spark, folder):
    table = AppendTable(folder)
    for batch_id, records in [
        (0, []),
        (1, [("a", 1)]),
        (1, [("a", 1)]),
        (2, [("b", 2)]),
    ]:
        table.append(totals(spark, *records), batch_id)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert (rows(table.read_batch(0)), rows(table.read_batch(2))) == ([], [("b", 2)])


def test_retrying_partial_batch_appends_missing_daily_partitions(spark, folder):
    table = DailyAppendTable(folder, "day")
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    for batch_id, records in [
        (0, [(monday, 1)]),
        (0, [(monday, 1), (tuesday, 2)]),
        (1, []),
        (2, [(monday, 3)]),
    ]:
        table.append(make_df(spark, "day date, n int", records), batch_id)
    assert_rows_equal(
        table.read_batch(0, [monday, tuesday]), [(monday, 1), (tuesday, 2)]
    )
    assert_rows_equal(
        table.read_days([monday, date(2030, 1, 1)]), [(monday, 1), (monday, 3)]
    )
    assert (table.read().count(), table.read_batch(1, [monday]).count()) == (3, 0)


def test_merge_writes_only_changed_rows(spark, folder):
    def make_totals_df(num_rows, total):
        return spark.range(num_rows).select(
            col("id").cast("string").alias("key"), lit(total).alias("total")
        )

    def count_written_rows():
        return spark.read.parquet(f"{folder}/0*").count()

    table = MergeTable(folder, ["key"])
    replace_by_key = partial(replace_rows, keys=["key"])
    table.replace(make_totals_df(10_000, 1))
    for batch_id in (0, 0, 1):
        table.merge(make_totals_df(20, 2), replace_by_key, batch_id)
        assert count_written_rows() == 10_020
    assert_rows_equal(table.read().groupBy("total").count(), [(1, 9_980), (2, 20)])
    assert [
        set(rows(state_df, "total")) for state_df in table.changes(0) + table.changes(1)
    ] == [{(1,)}, {(2,)}, set(), set()]


def test_merge_ignores_replayed_batches_and_compaction_preserves_rows(
    spark, folder, monkeypatch
):
    def add_or_delete(target_df, updates_df):
        return ADD_TOTALS_BY_KEY(target_df, updates_df).where("total != 0")

    monkeypatch.setattr(incremental, "COMPACT_FROM_BATCHES", 3)
    table = MergeTable(folder, ["key"])
    expected = Counter()
    batches = [
        {"a": 1, None: 2, "b": 3},
        {"a": 10, None: -2},
        {None: 5, "b": -3},
        {},
        {"b": 7},
    ]
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            MergeTable(folder, ["key"]).merge(
                totals(spark, *batch.items()), add_or_delete, batch_id
            )
        expected += Counter(batch)
        assert_rows_equal(table.read(), expected.items())
    assert len(table.superseded_folders()) == 4


def test_failed_merge_preserves_previous_version(spark, folder):
    def failing_merge(target_df, updates_df):
        return updates_df.withColumn("total", raise_error("stopped").cast("bigint"))

    table = MergeTable(folder, ["key"])
    table.replace(totals(spark, ("a", 1), (None, 2)))
    with pytest.raises(Exception, match="stopped"):
        table.merge(totals(spark, (None, 5)), failing_merge, batch_id=0)
    assert_rows_equal(table.read(), [("a", 1), (None, 2)])
    table.merge(
        totals(spark, (None, 5)), partial(replace_rows, keys=["key"]), batch_id=0
    )
    assert_rows_equal(table.read(), [("a", 1), (None, 5)])
