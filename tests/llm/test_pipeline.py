from pathlib import Path

import pytest

import corpus_pipeline
from finloom.llm import queries
from finloom.llm.frames import stage
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    reference_token_ids,
    make_edge_case_rows,
)
from tests.support import make_df, read_records, rows


def test_each_stage_takes_effect_and_retains_clean_documents(spark, data_dir):
    labels = {row["doc_id"]: row for row in read_records(data_dir, "labels")}
    docs_df = queries.read_documents(spark, data_dir).selectExpr(
        "*", *(f"1 AS {name}" for name in [*CONFLICTING_COLUMNS, "predicted"])
    )
    snapshots = [dict(rows(docs_df, "doc_id", "text"))]
    expected_dtypes = docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        snapshots.append(dict(rows(docs_df, "doc_id", "text")))

    def retention_rate(stage_index, label, value):
        matching_ids = [
            doc_id
            for doc_id in snapshots[stage_index]
            if doc_id in labels and labels[doc_id][label] == value
        ]
        return sum(
            doc_id in snapshots[stage_index + 1] for doc_id in matching_ids
        ) / len(matching_ids)

    assert retention_rate(0, "toxic", 1) < 0.35 and retention_rate(0, "toxic", 0) > 0.98
    assert (
        retention_rate(1, "quality", 0) < 0.1 and retention_rate(1, "quality", 1) > 0.98
    )
    assert (
        len(set(snapshots[3].values()))
        == len(snapshots[3])
        < len(set(snapshots[2].values()))
    )
    segments_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    token_counts = [
        len(ids) + 1
        for ids in reference_token_ids(queries.BYTE_TOKENIZER, snapshots[3].values())
    ]
    assert dict(rows(segments_df.groupBy("doc_id").sum("length"))) == dict(
        zip(snapshots[3], token_counts)
    )


@pytest.mark.parametrize("records", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_runs_without_labels(spark, tmp_path: Path, records):
    for table_name, table_rows in [("documents", records), ("labels", [])]:
        make_df(spark, queries.SCHEMAS[table_name], table_rows).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    packed_docs = rows(
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0"), "doc_id"
    )
    # Deduplication removes three duplicate texts and one duplicate row.
    assert len(packed_docs) == max(0, len(records) - 4)
