import random

import pytest
from pyspark.sql.functions import array, col, greatest, lit

from finloom.llm import queries
from finloom.llm.quality import score_quality, parse_url_site
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_text
from tests.support import evaluate, make_df, read_records, rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_predictions_meet_minimum_recall(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_records(data_dir, "labels")
    }
    predictions = rows(
        queries.quality_scores(spark, data_dir).where("held_out"), "doc_id", "predicted"
    )
    for label, min_recall in [(0, 0.85), (1, 0.98)]:
        is_correct = [
            predicted == label
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


@pytest.mark.usefixtures("without_broadcasts")
def test_identical_texts_are_scored_by_site_prior_with_shrinkage(spark):
    # (host, path) -> (positive, negative) label counts. Each site also has one unlabelled document.
    site_counts = {
        ("fine", "a"): (95, 5),
        ("fine", "b"): (90, 10),
        ("fine", "forum"): (25, 75),
        ("fine", "new"): (0, 0),
    }
    site_counts |= {
        ("spam", "a"): (5, 95),
        ("spam", "b"): (10, 90),
        ("spam", "new"): (0, 0),
        ("once", "a"): (0, 1),
    }
    site_counts |= {(f"host{n}", path): (45, 5) for n in range(6) for path in "ab"} | {
        (None, None): (0, 0)
    }
    label_rows = [
        (*site, label)
        for site, (n_positive, n_negative) in site_counts.items()
        for label in [1] * n_positive + [0] * n_negative + [None]
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, host string, path string, quality int",
        [(doc_id, *row) for doc_id, row in enumerate(label_rows)],
    )
    scored_df = score_quality(
        labels_df.withColumn("text", lit("same")),
        labels_df,
        col("host"),
        col("path"),
        labels_df.columns,
    )
    scores = {
        (host, path): score
        for host, path, score in rows(
            scored_df.where("quality IS NULL"), "host", "path", "score"
        )
    }
    global_prior = (765 + 1) / (1101 + 2)
    assert scores[None, None] == pytest.approx(global_prior, abs=1e-3)
    assert scores["fine", "a"] == pytest.approx(0.95, abs=0.03)
    assert scores["fine", "forum"] == pytest.approx(0.25, abs=0.05)
    assert scores["spam", "a"] < scores["spam", "new"] < 0.5 < scores["fine", "new"]
    assert scores["spam", "new"] < scores["once", "a"] < global_prior


def test_sampling_noise_between_sites_does_not_affect_predictions(spark):
    rng = random.Random(1)
    label_rows = [(doc_id, int(rng.random() < 0.8)) for doc_id in range(600)]
    # Simulate low-quality documents by deliberately corrupting their text.
    docs_df = make_documents_df(
        spark,
        [
            (
                doc_id,
                (
                    generate_text(doc_id, 60)
                    if label
                    else generate_text(doc_id, 60).replace(" ", "### ")
                ),
            )
            for doc_id, label in label_rows
        ],
    )
    labels_df = make_df(spark, LABEL_SCHEMA, label_rows[:300])
    scored_df = score_quality(
        docs_df,
        labels_df,
        greatest(col("doc_id") % 30, lit(10)),
        lit("a"),
        max_examples=100,
    )
    assert sorted(rows(scored_df, "doc_id", "predicted")) == label_rows
    assert all(abs(prior - 0.8) < 0.1 for (prior,) in rows(scored_df, "site_prior"))


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], 0.5), ([(4, 1), (4, 0), (None, 1), (5, None), (6, 7)], 1 / 3)],
)
def test_edge_case_rows_and_labels_fall_back_to_prior(spark, marks, expected):
    records = make_edge_case_rows()
    scored_df = score_quality(
        make_documents_df(spark, records),
        make_df(spark, LABEL_SCHEMA, marks),
        col("host"),
        lit(None),
    )
    assert rows(scored_df, "score") == [(pytest.approx(expected, abs=1e-6),)] * len(
        records
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            score_quality(
                make_documents_df(spark, []),
                make_df(spark, LABEL_SCHEMA, [(1, 1)]),
                col("host"),
                col("key"),
            )
        )
        == []
    )


def test_parse_url_site_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/a?x=1",
        "http://m.example.org/a.html",
        "not a url",
        None,
    ]
    expected = [
        ["example.org", "blog"],
        ["example.org", ""],
        [None, None],
        [None, None],
    ]
    assert evaluate(spark, "string", urls, array(*parse_url_site(col("x")))) == expected
