"""All file contents in this module, including the malformed ones, are synthetic test data."""

import csv
import io
import random
from types import SimpleNamespace

import pytest

from finloom.jobs import ingestion, ledger, refresh
from finloom.operators.uploads import file_inventory
from finloom.sources import landing as landing_module
from finloom.sources.csv_files import (
    RECORD_METADATA_COLUMN,
    CsvFiles,
    read_bronze_csv,
    read_raw_csv,
)
from tests.support import assert_rows_equal, land, rows, utc

PNL_CSV_HEADER = "Line_Id,Period,Business_Segment,Revenue\n"


@pytest.mark.parametrize(
    "name", ["a (final) [2].csv", "_b.csv", ".c.csv", "_old/d.csv"]
)
def test_raw_csv_preserves_field_values(landing, uploads, name):
    content = '﻿a,b,c\r\n1,"x\r\ny",3\r\n\r\n 4 ,5\n\n6,"",7,8\r\n#9,"q""r, s",\\\r\n,,\r\na,b,"c"\r\n1,\r\n'
    land(
        uploads,
        {
            f"csv/t/{name}": content,
            "csv/t/empty.csv": "",
            "csv/t/b.csv.tmp": "a,b,c\nno,no,no",
        },
    )
    expected = [
        ("1", "x\r\ny", "3"),
        (" 4 ", "5", None),
        ("6", None, "7"),
        ("#9", 'q"r, s', "\\"),
    ]
    assert_rows_equal(
        read_raw_csv(landing, "csv/t"),
        [*expected, (None,) * 3, ("a", "b", "c"), ("1", None, None)],
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_raw_csv_preserves_quoted_carriage_returns(landing, uploads, end):
    content = end.join(["a,b", '1,"z\r"', '"y\r",', "2,x", ""])
    land(uploads, {"t/a.csv": content, "t/_b.csv": content})
    assert_rows_equal(
        read_raw_csv(landing, "t"), [("1", "z\r"), ("y\r", None), ("2", "x")] * 2
    )


@pytest.mark.parametrize("name", ["big.csv", "_big.csv"])
def test_large_file_parsing_matches_python_csv_module(landing, uploads, name):
    rng, buffer = random.Random(3), io.StringIO()
    values = [
        "plain",
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "é北",
        "x" * 300,
    ]
    records = [
        [str(n), *rng.choices(values, k=rng.choice([0, 2, 3, 3, 5]))]
        for n in range(20_000)
    ]
    csv.writer(buffer).writerows([["id", "a", "b", "c"], *records])
    land(uploads, {f"t/{name}": buffer.getvalue()})
    expected = [
        (*(value or None for value in [*record, "", "", ""][:4]), len(record))
        for record in records
    ]
    assert_rows_equal(
        CsvFiles(landing, "t")
        .by_name()
        .select("id", "a", "b", "c", f"{RECORD_METADATA_COLUMN}.field_count"),
        expected,
    )


def test_files_with_different_schemas_are_unioned_by_name(landing, uploads):
    land(
        uploads,
        {
            "t/1.csv": "a,b\n1,2\n",
            "t/2.csv": "a,b\n3,4,5\n",
            "t/3.csv": 'extra,B,a\n" x\n",7,6\n8,9\n',
        },
    )
    df = read_raw_csv(landing, "t")
    assert df.columns == ["a", "b", "extra"]
    assert_rows_equal(
        df, [("1", "2", None), ("3", "4", None), ("6", "7", " x\n"), (None, "9", "8")]
    )


def test_bronze_csv_splits_records_on_every_line_break(landing, uploads):
    land(uploads, {"t/a.csv": 'a,b\r\n"1,5","two\nlines"\r\n\r\n'})
    assert_rows_equal(read_bronze_csv(landing, "t"), [("1,5", "two"), ('lines"', None)])


def test_inventory_includes_empty_and_underscore_prefixed_files(landing, uploads):
    land(
        uploads,
        {
            "top.md": "x" * 256,
            "a/_done": "",
            "a/b.csv": "x" * 768,
            "a/b/c/d/é.pdf": "x" * 1024,
        },
    )
    expected = [
        ("top.md", "", "top.md", 256, 0.2, 1),
        ("a/_done", "a", "_done", 0, 0.0, 2),
    ]
    expected += [
        ("a/b.csv", "a", "b.csv", 768, 0.8, 2),
        ("a/b/c/d/é.pdf", "a/b/c/d", "é.pdf", 1024, 1.0, 1),
    ]
    assert_rows_equal(file_inventory(landing.list_files()), expected)


def test_large_directory_tree_is_listed_across_multiple_partitions(
    landing, uploads, monkeypatch
):
    monkeypatch.setattr(landing_module, "FOLDERS_PER_TASK", 2)
    monkeypatch.setattr(landing_module, "ENTRIES_PER_BATCH", 3)
    paths = [
        f"{a}/{b}/{c}.txt" for a in range(5) for b in range(3) for c in range(4)
    ] + ["d/" * 7 + "deep.txt"]
    land(uploads, dict.fromkeys(paths, "x"))
    listed_files = rows(landing.list_files().selectExpr("path", "spark_partition_id()"))
    assert sorted(path for path, _ in listed_files) == sorted(paths)
    assert len({partition_id for _, partition_id in listed_files}) > 3


def test_hidden_files_are_ingested_and_counted(landing, uploads, warehouse):
    pdf_paths = [
        "docs/a.pdf",
        "docs/_b.pdf",
        "docs/.c.pdf",
        "docs/_old/d.pdf",
        "docs/_year=2024/e.pdf",
    ]
    land(
        uploads,
        dict.fromkeys(pdf_paths, "x") | {"docs/_empty.pdf": ""},
        utc(2024, 5, 6),
    )
    ingested_df = ingestion.ingest_pdf_files(landing, warehouse).drop("file_name")
    assert_rows_equal(
        ingested_df, [(path, utc(2024, 5, 6), 1, b"x") for path in pdf_paths]
    )
    csv_paths = [
        "csv/t/a.csv",
        "csv/t/_b.csv",
        "csv/t/.c.csv",
        "csv/_u/d.csv",
        "csv/_v.csv",
    ]
    land(uploads, dict.fromkeys(csv_paths, "a,b\n1,2\nshort\n"))
    assert_rows_equal(
        ingestion.quarantine_records(landing, warehouse),
        [(path, 1, 1, 0) for path in csv_paths],
    )


def test_text_ingestion_computes_counts_and_truncates_safely(
    landing, uploads, warehouse
):
    land(
        uploads,
        {
            "text/empty.txt": "",
            "text/edges.txt": " a b ",
            "text/cut.txt": "abcd€",
            "text/skip.bak": "x",
        },
    )
    land(uploads, {"text/deep/bad.txt": b"a\xe9 b", "text/nbsp.txt": "a b"})
    df = ingestion.ingest_text_files(landing, warehouse, max_bytes=6)
    expected = [
        ("empty.txt", "", 1, 0),
        ("edges.txt", " a b ", 4, 5),
        ("cut.txt", "abcd�", 1, 5),
    ]
    expected += [("bad.txt", "a� b", 2, 4), ("nbsp.txt", "a b", 1, 3)]
    assert_rows_equal(
        df.select("filename", "content", "word_count", "char_count"), expected
    )
    assert rows(df.where("truncated"), "filename", "size_bytes") == [("cut.txt", 7)]


def test_pdf_ingestion_stores_raw_bytes(landing, uploads, warehouse):
    files = {
        "docs/10k/2024/a b+c.pdf": b"\xff\x00",
        "docs/upper.PDF": "x",
        "docs/empty.pdf": "",
    }
    land(uploads, files, utc(2024, 5, 6))
    expected = [
        ("docs/10k/2024/a b+c.pdf", "a b+c.pdf", utc(2024, 5, 6), 2, b"\xff\x00")
    ]
    assert rows(ingestion.ingest_pdf_files(landing, warehouse)) == expected


def test_sync_reflects_added_modified_and_deleted_files(landing, uploads, warehouse):
    def run_sync():
        return ingestion.sync_csv_folder(landing, warehouse).select(
            "Budget", "_ingestion_source"
        )

    a, b, c = (f"csv/budget_vs_actual_raw/{name}.csv" for name in "abc")
    land(uploads, {a: "Budget\n1\n", b: "Budget\r\n2\r\n\r\n"})
    assert_rows_equal(run_sync(), [("1", a), ("2", b)])
    (uploads / a).unlink()
    land(uploads, {b: "Budget\n20\n", c: "Budget\n3\n"})
    assert_rows_equal(run_sync(), [("20", b), ("3", c)])
    for name in (b, c):
        (uploads / name).unlink()
    assert rows(run_sync()) == []


def test_full_ingestion_is_idempotent(landing, uploads, warehouse):
    land(
        uploads,
        {
            f"csv/{name}/a.csv": ",".join(header) + "\n1\n2\n"
            for name, header in ingestion.DATA_SETS.items()
        },
    )
    land(uploads, {"docs/10k/a.pdf": "x", "text/a.txt": "x"})
    counts = dict.fromkeys([*ingestion.DATA_SETS, "budget_live"], 2) | {
        "pdf_files": 1,
        "unstructured_docs_raw": 1,
    }
    for _ in range(2):
        assert_rows_equal(
            ingestion.run_ingestion(landing, warehouse),
            [(*item, None) for item in counts.items()],
        )


def test_type_inference_uses_all_values_in_each_folder(landing, uploads):
    content = f"n,big,d,day,flag,padded,none\n+1,{2**63},1,2024-02-29,TRUE, 1,\n"
    land(
        uploads,
        {
            "x/a.csv": content,
            "x/b.csv": "d,n\n1e3,-2\n",
            "y/c.csv": "day,d\n2023-02-29,NaN\n",
            "z.csv": "only\n",
        },
    )
    expected = {
        ("x", "n"): ("bigint", 2),
        ("x", "big"): ("double", 1),
        ("x", "d"): ("double", 2),
    }
    expected |= {
        ("x", "day"): ("date", 1),
        ("x", "flag"): ("boolean", 1),
        ("x", "padded"): ("string", 1),
    }
    expected |= {
        ("x", "none"): ("string", 0),
        ("y", "day"): ("string", 1),
        ("y", "d"): ("string", 1),
    }
    expected |= {("", "only"): ("string", 0)}
    assert_rows_equal(
        ingestion.infer_csv_types(landing),
        [key + value for key, value in expected.items()],
    )


def test_malformed_records_are_quarantined_with_raw_text(landing, uploads, warehouse):
    path1 = "csv/t/1.csv"
    path2 = "csv/t/2.csv"
    path3 = "csv/u/3.csv"
    land(
        uploads,
        {
            path1: 'a,b\r\n"1,\n2",\r\nshort\r\n3,"4,5",\r\n',
            path2: "a,b,c\n6,7\n8,9,0\n",
            path3: "a\n",
        },
    )
    assert_rows_equal(
        ingestion.quarantine_records(landing, warehouse),
        [(path1, 1, 1, 1), (path2, 1, 1, 0), (path3, 0, 0, 0)],
    )
    assert_rows_equal(
        warehouse.table("t_good"),
        [("1,\n2", None, None, path1), ("8", "9", "0", path2)],
    )
    expected = [
        (path1, "short", "short"),
        (path1, "long", '3,"4,5",'),
        (path2, "short", "6,7"),
    ]
    assert_rows_equal(warehouse.table("csv_quarantine"), expected)


def test_medallion_pipeline_builds_gold_from_uploads(
    landing, uploads, warehouse, caplog
):
    land(
        uploads,
        {
            "csv/pnl_raw.csv": PNL_CSV_HEADER
            + '1,Q1,CP,"$1,000"\n1,Q1,CP,0.5M\n2,Q1,,7\n3,Q1,CP,USD 5\n'
        },
    )
    tables = ledger.run_medallion(landing, warehouse)
    assert [table.count() for table in tables.values()] == [4, 3, 2]
    assert_rows_equal(tables["pnl_gold"], [("CP", "Q1", 501_000.0), (None, "Q1", 7.0)])
    assert "valid_revenue dropped 1 rows" in caplog.text


def test_interrupted_refresh_resumes_from_failed_task_next_day(
    spark, landing, warehouse, monkeypatch
):
    started_tasks = []
    monkeypatch.setattr(
        refresh,
        "datetime",
        SimpleNamespace(now=lambda tz: utc(2025, 1, 6 + len(started_tasks) // 2)),
    )

    def make_task(name):
        def run(landing, warehouse):
            started_tasks.append(name)
            if started_tasks == ["first", "second"]:
                raise OSError("stopped")
            return {f"{name}_table": spark.range(len(name))}

        return run

    tasks = {name: make_task(name) for name in ("first", "second", "third")}
    with pytest.raises(OSError, match="stopped"):
        refresh.run_daily_refresh(landing, warehouse, tasks)
    resumed_report = rows(refresh.run_daily_refresh(landing, warehouse, tasks))
    assert started_tasks == ["first", "second", "second", "third"]
    assert resumed_report == [
        (f"{name}_table", i + 1, name, len(name), "done")
        for i, name in enumerate(tasks)
    ]
    statuses = [
        record["status"] for record in refresh.refresh_journal(warehouse).records()
    ]
    assert statuses == ["done", "failed", "done", "done"]
    assert rows(refresh.run_daily_refresh(landing, warehouse, tasks)) == resumed_report
    assert started_tasks[4:] == list(tasks)
