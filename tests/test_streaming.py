"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries or failures."""

import random
import time

import pytest

from finloom.operators.trades import from_kafka
from finloom.plans.definitions import load_sql_definition
from finloom.sources.incremental import AppendTable, DailyAppendTable, MergeTable
from finloom.sources.tables import read_table, stream_table
from finloom.streaming.answers import AnswerQualityStream
from finloom.streaming.documents import ExtractionStream, IndexStream
from finloom.streaming.ledger import BudgetStream, BudgetTotalsStream, PnlStream
from finloom.streaming.trades import DailyPriceStream, MessageStream
from finloom.streaming.uploads import CsvMergeStream, TypedCsvStream
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    land,
    read_records,
    utc,
)

INDEX_COLUMNS = ("doc_id", "chunk_no", "ticker", "doc_type", "section", "word_count")
# Maps each SQL definition name to (source table, job class, result reader).
JOBS = {
    "stream_pnl_gold": ("pnl_raw", PnlStream, lambda job: job.gold.read()),
    "stream_budget_upsert": ("budget_revisions", BudgetStream, BudgetStream.live_lines),
    "stream_budget_totals": (
        "budget_revisions",
        BudgetTotalsStream,
        BudgetTotalsStream.totals,
    ),
    "stream_daily_prices": ("tick_messages", DailyPriceStream, DailyPriceStream.prices),
    "stream_index_sync": (
        "parsed_docs",
        IndexStream,
        lambda job: job.index.read().select(*INDEX_COLUMNS),
    ),
    "stream_answer_quality": (
        "agent_outputs",
        AnswerQualityStream,
        AnswerQualityStream.daily_quality,
    ),
}


def fail_after_first_write(patch):
    def inject_failure(write):
        def write_then_fail(*args):
            write(*args)
            raise OSError("stopped")

        return write_then_fail

    patch.setattr(AppendTable, "append", inject_failure(AppendTable.append))
    patch.setattr(DailyAppendTable, "append", inject_failure(DailyAppendTable.append))
    patch.setattr(MergeTable, "_publish", inject_failure(MergeTable._publish))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_mid_batch_failure(
    spark, data_dir, tmp_path, folder, monkeypatch, name
):
    table, job_cls, read_result = JOBS[name]

    def run_stream():
        job = job_cls(
            folder,
            *(
                [read_table(spark, data_dir, "questions")]
                if job_cls is AnswerQualityStream
                else []
            )
        )
        job.catch_up(stream_table(spark, str(tmp_path), table))
        return job

    records = read_records(data_dir, table)
    random.Random(7).shuffle(records)
    append_parquet_file(tmp_path, table, records[::2])
    run_stream()
    append_parquet_file(tmp_path, table, records[1::2])
    with monkeypatch.context() as patch:
        fail_after_first_write(patch)
        with pytest.raises(Exception, match="stopped"):
            run_stream()
    assert_matches_sql(read_result(run_stream()), load_sql_definition(name), data_dir)


def test_stream_without_input_files_produces_empty_tables(spark, tmp_path, folder):
    (tmp_path / "pnl_raw.parquet").mkdir()
    job = PnlStream(folder)
    job.catch_up(stream_table(spark, str(tmp_path), "pnl_raw"))
    assert job.gold.read().count() == job.bronze.read().count() == 0


def test_deduplicates_redelivered_messages_and_retains_malformed_messages(
    spark, folder
):
    # Synthetic Kafka payloads, some deliberately malformed.
    payloads = [
        b'{"ticker":"A","price":2,"shares":1.5}',
        b'{"ticker":"\xff"}',
        b'{"ticker',
        b"",
        None,
    ]
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    records = [
        ("t", 0, offset, None, payload, utc(2025, 1, offset + 1))
        for offset, payload in enumerate(payloads)
    ]
    job = MessageStream(folder)
    for batch_id, batch in enumerate([records[:2] * 2, records]):
        job.apply(from_kafka(make_df(spark, schema, batch)), batch_id)
    expected = [
        ("ok", "A", 2.0, None, None),
        *(("malformed", None, None, None, payload) for payload in payloads[1:3]),
    ]
    messages_df = job.messages.read().select(
        "status", "ticker", "price", "shares", "raw_value"
    )
    assert_rows_equal(messages_df, expected + [("empty", None, None, None, None)] * 2)


def test_duplicate_check_pushes_down_batch_offset_range(spark, folder, capsys):
    def make_messages_df(*offsets):
        return make_df(
            spark,
            "tick_messages",
            [("it's", 3, offset, None, b"", utc(2025, 1, 1)) for offset in offsets],
        )

    job = MessageStream(folder)
    job.apply(make_messages_df(*range(50)), 0)
    _, overlap_df = job.stored_overlap(make_messages_df(48, 60))
    assert_rows_equal(overlap_df, [("it's", 3, 48), ("it's", 3, 49)])
    overlap_df.explain("formatted")
    assert "GreaterThanOrEqual(msg_offset,48)" in capsys.readouterr().out


def test_stream_raises_error_listing_files_it_would_skip(landing, uploads, folder):
    land(
        uploads,
        {
            "csv/pnl/a.csv": "id\n1\n",
            "csv/pnl/_b.csv": "id\n2\n",
            "docs/10k/_old/c.pdf": "x",
        },
    )
    jobs = [
        CsvMergeStream(folder / "1", landing, "pnl", ["id"], "id"),
        TypedCsvStream(folder / "2", landing, "pnl"),
    ]
    for job, skipped_file in zip(
        [*jobs, ExtractionStream(folder / "3", landing)],
        ["_b.csv", "_b.csv", "_old/c.pdf"],
    ):
        with pytest.raises(ValueError, match=skipped_file):
            job.catch_up(job.arrivals())


def test_empty_document_supersedes_older_versions(spark, folder):
    job = IndexStream(folder)
    for doc_id, (day, text, expected_count) in enumerate(
        [(1, "first", 1), (3, "", 0), (2, "late", 0)]
    ):
        job.apply(
            make_df(
                spark,
                "parsed_docs",
                [(doc_id, "10k", "A", 2024, None, utc(2025, 1, day), text)],
            ),
            doc_id,
        )
        assert job.index.read().count() == expected_count


def test_csv_stream_preserves_schema_and_ingests_late_files(landing, uploads, folder):
    def run_stream():
        job = TypedCsvStream(folder, landing, "loans", hints={"rate": "double"})
        job.catch_up(job.arrivals())
        return job.table.read()

    land(
        uploads,
        {"csv/loans/a.csv": "id,rate,secured\r\n1,3,TRUE\r\n", "csv/loans/_done": ""},
        utc(2025, 6, 1),
    )
    assert run_stream().dtypes == [
        ("id", "bigint"),
        ("rate", "double"),
        ("secured", "boolean"),
        ("path", "string"),
    ]
    land(
        uploads,
        {"csv/loans/b (old).csv": "secured,id,rate\nyes,x,2.5\n"},
        utc(2022, 1, 1),
    )
    assert_rows_equal(
        run_stream(),
        [(1, 3.0, True, "csv/loans/a.csv"), (None, 2.5, None, "csv/loans/b (old).csv")],
    )


def test_stale_file_does_not_overwrite_newer_rows(landing, uploads, folder):
    job = CsvMergeStream(folder, landing, "pnl", ["id", "value"], "id")
    land(
        uploads,
        {"csv/pnl/new.csv": "id,value\n1,z\n1,last\n,no key\n1,too,long\n"},
        utc(2025, 6, 1),
    )
    job.catch_up(job.arrivals())
    land(uploads, {"csv/pnl/old.csv": "id,value\n1,stale\n2,only\n"}, utc(2022, 1, 1))
    job.catch_up(job.arrivals())
    assert_rows_equal(
        job.table.read().select("id", "value", "path"),
        [
            ("1", "last", "csv/pnl/new.csv"),
            ("2", "only", "csv/pnl/old.csv"),
        ],
    )
    assert_rows_equal(
        job.quarantine.read(),
        [
            ("csv/pnl/new.csv", "has_key", ",no key"),
            ("csv/pnl/new.csv", "field_count", "1,too,long"),
        ],
    )


def test_interval_trigger_ingests_new_files_and_tolerates_non_text_documents(
    landing, uploads, folder
):
    land(
        uploads,
        {
            "docs/10k/a.pdf": "Fiscal year: 2024\fEmployees: 9",
            "docs/annual_report/skipped.pdf": "x",
        },
    )
    job = ExtractionStream(folder, landing)
    query = job.start(job.arrivals(), every="1 second")
    try:
        query.processAllAvailable()
        # Synthetic file that cannot be decoded as text.
        land(uploads, {"docs/10q/2022/b.pdf": b"\xff"}, utc(2022, 1, 1))
        deadline = time.monotonic() + 120
        while not job.figures.holds(1) and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    figures_df = job.figures.read().select(
        "doc_type", "failed", "page_count", "fiscal_year", "total_employees"
    )
    assert_rows_equal(
        figures_df, [("10k", False, 2, 2024, 9), ("10q", True, None, None, None)]
    )
    assert job.pages.read().count() == 3
