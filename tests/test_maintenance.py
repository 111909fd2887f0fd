from collections import Counter, defaultdict
from statistics import mean

import pytest

from finloom.jobs.maintenance import (
    file_number,
    replace_if_unchanged,
    rewrite_clustered,
)
from finloom.plans import market
from tests.support import assert_rows_equal, make_df, read_records, rows


def test_compaction_orders_files_and_splits_hot_key(spark, warehouse):
    records = [
        (n, "hot" if n % 3 else [None, "a", "Z", "é"][n % 4]) for n in range(600)
    ]
    warehouse.replace(
        "t", make_df(spark, "id int, ticker string", records).repartition(12)
    )
    clustered_df = rewrite_clustered(
        warehouse.table_folder("t"), warehouse, "t", ["ticker", "id"]
    )
    assert_rows_equal(clustered_df, records)
    file_numbers = [
        number
        for (number,) in rows(
            clustered_df.withColumn("file", file_number()).orderBy("ticker", "id"),
            "file",
        )
    ]
    assert file_numbers == sorted(file_numbers)
    assert set(file_numbers) == {0, 1, 2, 3}
    assert max(Counter(file_numbers).values()) < 250


def test_clustering_colocates_rows_by_both_ticker_and_date(spark, data_dir):
    result = rows(market.cluster_prices_two_ways(spark, data_dir))
    expected = [
        (r["company_name"], r["date"], r["price_close"], r["volume"])
        for r in read_records(data_dir, "ticker_prices")
    ]
    assert_rows_equal([row[:4] for row in result], expected)
    rows_per_file = Counter(row[4] for row in result)
    assert sorted(rows_per_file) == list(range(32))
    assert max(rows_per_file.values()) <= 2 * mean(rows_per_file.values())
    for key_index in (0, 1):
        files_by_key = defaultdict(set)
        for row in result:
            files_by_key[row[key_index]].add(row[4])
        assert mean(map(len, files_by_key.values())) <= len(rows_per_file) / 3


def test_rewrite_that_changes_rows_is_not_committed(spark, warehouse):
    original_df = warehouse.replace("t", make_df(spark, "a int, b int", [(1, None)]))
    with pytest.raises(RuntimeError, match="not switched"):
        replace_if_unchanged(
            warehouse, "t", original_df, make_df(spark, "a int, b int", [(None, 1)])
        )
    assert rows(warehouse.table("t")) == [(1, None)]
