import random
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations

import duckdb
import pytest

from finloom.jobs.ledger import BudgetStore, build_clean_gold
from finloom.operators import budget, pnl
from finloom.operators.spellings import cluster_spellings
from finloom.plans import ledger
from finloom.plans.definitions import load_sql_definition
from tests.support import assert_rows_equal, make_df, read_records, rows, utc


def make_pnl_row(line_id, day=1, **fields):
    return {"line_id": line_id, "ingested_at": utc(2024, 1, day)} | fields


def test_segment_standardization_is_idempotent(spark):
    cases = {
        "prof. svcs": ("Professional Services", True),
        "Cloud Platform": ("Cloud Platform", True),
    }
    cases |= {
        "COMPUTE_HW": ("Compute Hardware", True),
        "Clod": ("Clod", False),
        "": ("", False),
        None: (None, False),
    }
    first_pass_df = pnl.standardize_segments(
        make_df(spark, "business_segment string", [(spelling,) for spelling in cases])
    )
    assert rows(first_pass_df, "segment", "recognized") == list(cases.values())
    second_pass_df = pnl.standardize_segments(
        first_pass_df.select("segment").toDF("business_segment")
    )
    assert rows(second_pass_df, "segment", "recognized") == list(cases.values())


def test_latest_lines_breaks_ties_without_mixing_rows(spark):
    records = [
        make_pnl_row("a", 2, period="Q1", remark="z"),
        make_pnl_row("a", 2, period="Q2"),
        make_pnl_row("a", 1, period="Q3"),
        make_pnl_row(None),
    ]
    assert rows(
        pnl.latest_lines(make_df(spark, "pnl_raw", records)),
        "period",
        "remark",
        "copies",
    ) == [("Q2", None, 3)]


def test_content_dedup_compares_per_column_and_distinguishes_null_from_empty(spark):
    records = [
        make_pnl_row(None, region="x"),
        make_pnl_row("b", 2, region="x"),
        make_pnl_row("b", 3, region="x"),
        make_pnl_row("c", customer="x"),
    ]
    deduplicated_df = pnl.dedup_lines_by_content(
        make_df(spark, "pnl_raw", [*records, make_pnl_row("d", region="x", remark="")])
    )
    expected = [
        ("b", utc(2024, 1, 2), 3),
        ("c", utc(2024, 1, 1), 1),
        ("d", utc(2024, 1, 1), 1),
    ]
    assert_rows_equal(
        deduplicated_df.select("line_id", "ingested_at", "copies"), expected
    )


def test_rejected_line_does_not_fall_back_to_older_version(spark, warehouse):
    records = [
        make_pnl_row("a", 1, revenue="$5"),
        make_pnl_row("a", 2, revenue="TBD"),
        make_pnl_row(None, revenue="$1"),
    ]
    records += [
        make_pnl_row(line_id, revenue=text, business_segment="CP")
        for line_id, text in zip("bcd", ["€0.10", "EUR 0.2", "7"])
    ]
    gold_df = build_clean_gold(make_df(spark, "pnl_raw", records), warehouse)
    assert_rows_equal(
        gold_df,
        [
            ("Cloud Platform", None, "EUR", 2, Decimal("0.30")),
            ("Cloud Platform", None, None, 1, 7),
        ],
    )
    rejected_df = warehouse.table("pnl_quarantine").select("revenue", "rejected_by")
    assert_rows_equal(rejected_df, [("TBD", "readable_money"), ("$1", "has_line_id")])


def test_customer_master_join_does_not_drop_or_duplicate_rows(spark):
    schema = "Customer string, Customer_Name string, Industry string, Product string, Product_Family string"
    master_df = make_df(
        spark,
        schema,
        [
            ("c", "Old", "farms", "p", "f"),
            ("c", "Young", None, "q"),
            ("blank",),
            (None, "No"),
        ],
    )
    facts_df = make_df(
        spark,
        "customer string, product string",
        [("c", "p"), ("c", "p"), ("blank", "q"), (None, None)],
    )
    expected = [("c", "p", "Young", "farms", "f", True)] * 2 + [
        ("blank", "q", None, None, None, True),
        (*[None] * 5, False),
    ]
    assert_rows_equal(pnl.with_customer_master(facts_df, master_df), expected)


def test_load_monitor_approximations_are_within_error_bounds(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pnl_raw.parquet").create_view("pnl_raw")
        exact_stats = conn.sql(
            f"""SELECT date_trunc('month', make_timestamp(epoch_us(ingested_at)))::DATE,
                       count(*), count(DISTINCT customer),
                       list(revenue_amount ORDER BY revenue_amount) FILTER (revenue_amount IS NOT NULL)
                FROM ({load_sql_definition("pnl_readings")}) GROUP BY 1 ORDER BY 1"""
        ).fetchall()
    for actual, (month, row_count, customer_count, amounts) in zip(
        sorted(rows(ledger.pnl_load_monitor(spark, data_dir))), exact_stats, strict=True
    ):
        assert actual[:3] == (month, row_count, row_count - len(amounts))
        assert abs(actual[3] - customer_count) <= max(0.05 * customer_count, 2)
        for probability, quantile in zip((0.5, 0.99), actual[4:]):
            rank_errors = [
                abs(rank - probability * len(amounts))
                for rank, x in enumerate(amounts, start=1)
                if x == quantile
            ]
            assert min(rank_errors) <= 0.005 * len(amounts) + 1


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def brute_force_categories(spellings):
    counts = Counter(spelling for spelling in spellings if spelling is not None)
    normalized = {
        spelling: re.sub("[^A-Za-z0-9]", "", spelling).lower() for spelling in counts
    }
    clusters = {spelling: {spelling} for spelling in counts}
    for a, b in combinations(counts, 2):
        if b not in clusters[a] and 5 * edit_distance(
            normalized[a], normalized[b]
        ) <= max(len(normalized[a]), len(normalized[b])):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (name, counts[name], min(members, key=lambda m: (-counts[m], m)), len(members))
        for name, members in clusters.items()
    ]


def generate_spelling_variants():
    rng = random.Random(4)
    spellings = ["", "--", "é", None, "CP", "c.p", "abcd", "abcde", "abcdef"]
    for length in (5, 9, 10, 16, 24, 60):
        letters = rng.choices("abc", k=length)
        for _ in range(30):
            for _ in range(rng.randint(1, length // 4 + 1)):
                pos = rng.randrange(len(letters) + 1)
                letters[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "abcxyz", k=rng.randint(0, 1)
                )
            spellings += ["".join(letters)] * rng.randint(1, 3)
    return spellings


@pytest.mark.parametrize("source", ["drifting", "table"])
def test_spelling_clusters_match_brute_force(spark, data_dir, source):
    spellings = (
        generate_spelling_variants()
        if source == "drifting"
        else [r["business_segment"] for r in read_records(data_dir, "pnl_raw")]
    )
    clusters_df = cluster_spellings(
        make_df(spark, "name string", [(spelling,) for spelling in spellings]), "name"
    )
    assert_rows_equal(clusters_df, brute_force_categories(spellings))


def test_budget_merge_publishes_change_feed_idempotently(spark, folder):
    def make_revisions_df(*revisions):
        records = [
            (
                revision_id,
                cost_center,
                None,
                "2024-01",
                version,
                amount,
                None,
                deleted,
                utc(2024, 1, 1),
            )
            for revision_id, cost_center, version, amount, deleted in revisions
        ]
        return make_df(spark, "budget_revisions", records)

    store = BudgetStore(folder)
    before_df = store.merge(
        make_revisions_df(
            (1, "gone", 2, 1, True),
            (2, "same", 1, 2, None),
            (3, "edited", 1, 3, False),
            (4, "cut", 1, 4, False),
        )
    )
    updates_df = make_revisions_df(
        (5, "gone", 1, 9, False),
        (6, "same", 2, 2, False),
        (7, "edited", 1, None, False),
        (8, "cut", 2, 4, True),
        (9, "new", None, 5, None),
    )
    expected = [
        ("edited", "update_before", 3),
        ("edited", "update_after", None),
        ("cut", "delete", 4),
        ("new", "insert", 5),
    ]
    for _ in range(2):
        assert_rows_equal(
            store.merge_and_publish(updates_df, 0).select(
                "cost_center", "change_type", "budget_amount"
            ),
            expected,
        )
    assert store.merge_and_publish(updates_df, 1).isEmpty()
    outcomes = dict(
        rows(
            budget.merge_outcomes(before_df, store.lines.read()),
            "cost_center",
            "outcome",
        )
    )
    assert outcomes == {"same": "updated", "edited": "updated", "new": "inserted"}
    stream_writer = (
        store.changes.read_stream().writeStream.format("memory").queryName("followed")
    )
    stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert spark.table("followed").count() == 4
