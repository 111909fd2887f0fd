"""Tests for the toxicity classifier. All insults are synthetic test data."""

import zlib

import pytest

from finloom.llm import queries
from finloom.llm.toxicity import TrainingLimits, train_toxicity
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, make_df, rows

INSULTS = [
    "blorfhead",
    "SNIVWIT",
    "grökling",
    "zumpfish",
    "zumpfer",
    "zumpfen",
    "zumpfy",
]


def corpus(count):
    """Generate documents where every fifth is toxic, cycling through insults so confirmed positives are representative."""
    insults = [
        f"{INSULTS[i % 7]}! {INSULTS[(i + 3) % 7]}" * (i % 5 == 0) for i in range(count)
    ]
    return [(i, f"{generate_text(i, 40)} {insults[i]}") for i in range(count)]


def make_confirmed_ids_df(spark, doc_ids):
    return make_df(spark, "doc_id bigint", zip(doc_ids))


@pytest.mark.parametrize(
    "limits",
    [
        TrainingLimits(),
        TrainingLimits(toxic_examples=60, unlabelled_examples=800, counted_terms=2_000),
    ],
)
def test_detects_unlabelled_toxic_documents(spark, limits):
    records = corpus(2_000)
    # 75% of toxic documents are unlabelled, so a model that treated unlabelled examples as negatives would detect none.
    model = train_toxicity(
        make_documents_df(spark, records),
        make_confirmed_ids_df(spark, [*range(0, 2_000, 20), 0, None, -1]),
        0.2,
        limits,
    )
    assert_rows_equal(
        model.score(make_documents_df(spark, records)).drop("score"),
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in records],
    )

    unseen_records = [
        (100, generate_text(1, 50_000) + " Blorfhead."),
        (101, "GRÖKLING"),
        (102, "you zumpfo"),
    ]
    scored_rows = rows(
        model.score(make_documents_df(spark, make_edge_case_rows() + unseen_records))
    )
    assert sorted(doc_id for doc_id, _, predicted in scored_rows if predicted) == [
        100,
        101,
        102,
    ]
    assert len(scored_rows) == len(make_edge_case_rows()) + 3
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)


def generate_non_toxic_words(count):
    """Return a string of synthetic words that appear in no other test text."""
    return " ".join(f"{i:04d}note" for i in range(count))


def test_training_counts_duplicate_toxic_texts_once(spark):
    records = corpus(2_000) + [
        (doc_id, f"{generate_non_toxic_words(1_000)} blorfhead")
        for doc_id in range(2_000, 3_000)
    ]
    docs_df = make_documents_df(spark, records)
    model = train_toxicity(
        docs_df,
        make_confirmed_ids_df(spark, [*range(0, 2_000, 20), *range(2_000, 3_000, 4)]),
        1_400 / 3_000,
    )
    assert_rows_equal(
        model.score(docs_df).drop("score"),
        [(doc_id, int(doc_id % 5 == 0 or doc_id >= 2_000)) for doc_id, _ in records],
    )
    assert not any(term[0].isdigit() for term in model.terms.to_pylist())


def test_feature_selection_keeps_insults_despite_many_higher_ranked_terms(spark):
    records = corpus(500) + [
        (doc_id, f"{generate_non_toxic_words(1_000)} blorfhead {doc_id}")
        for doc_id in range(2_000, 2_120)
    ]
    docs_df = make_documents_df(spark, records)
    model = train_toxicity(
        docs_df,
        make_confirmed_ids_df(spark, [*range(0, 500, 10), *range(2_000, 2_120, 2)]),
        220 / 620,
    )
    assert_rows_equal(
        model.score(docs_df).drop("score"),
        [(doc_id, int(doc_id % 5 == 0 or doc_id >= 2_000)) for doc_id, _ in records],
    )


def test_model_is_independent_of_term_broadcast_limit(spark, without_broadcasts):
    docs_df = make_documents_df(spark, corpus(500) + corpus(50))
    toxic_ids_df = make_confirmed_ids_df(spark, range(0, 500, 10))
    default_model, join_model = (
        train_toxicity(docs_df, toxic_ids_df, 0.2, limits)
        for limits in (TrainingLimits(), TrainingLimits(counted_terms=10))
    )
    assert join_model.terms.to_pylist() == default_model.terms.to_pylist()
    assert join_model.weights.tolist() == default_model.weights.tolist()
    assert rows(
        join_model.score(make_documents_df(spark, [(0, "snivwit")])), "predicted"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("count", "doc_ids", "prior"),
    [(0, [1], 0.1), (9, [], 0.1), (9, [0], 0), (9, [0], 0.1), (9, [0, 5], 1)],
)
def test_predicts_non_toxic_with_insufficient_training_data(
    spark, count, doc_ids, prior
):
    docs_df = make_documents_df(spark, corpus(count))
    assert (
        rows(
            train_toxicity(docs_df, make_confirmed_ids_df(spark, doc_ids), prior).score(
                docs_df
            ),
            "predicted",
        )
        == [(0,)] * count
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(dataset_name, flip_held_out):
        label_rows = [
            (
                doc_id,
                int(
                    (doc_id % 5 == 0)
                    ^ (flip_held_out and zlib.crc32(str(doc_id).encode()) % 5 == 0)
                ),
            )
            for doc_id in range(0, 900, 2)
        ]
        make_documents_df(spark, corpus(900)).write.parquet(
            f"{tmp_path}/{dataset_name}/documents.parquet"
        )
        make_df(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
            f"{tmp_path}/{dataset_name}/labels.parquet"
        )
        return sorted(
            rows(queries.toxicity_scores(spark, f"{tmp_path}/{dataset_name}"))
        )

    baseline_scores = compute_scores("honest", False)
    assert baseline_scores == compute_scores("flipped", True)
    assert [predicted for *_, predicted in baseline_scores] == [
        int(doc_id % 5 == 0) for doc_id in range(900)
    ]
