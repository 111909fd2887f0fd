"""Tests for answer evaluation, feedback and model training. All answers and ratings are synthetic."""

import pytest
from pyspark.sql.functions import expr, upper

from finloom.jobs import evaluation
from finloom.operators import learning
from finloom.operators.answers import filter_by_kind
from finloom.sources.tables import read_tables
from tests.support import assert_rows_equal, make_df, rows


def test_answer_scores_use_term_set_overlap(spark, warehouse):
    outputs = [
        (1, "A b, c d e e", ["a B", None, "c d"]),
        (1, "a x", None),
        (1, None, ["a"]),
        (2, "a", ["a"]),
        (9, "a", []),
    ]
    answers = [
        {"output_id": i, "question_id": q, "response": r, "passages": p}
        for i, (q, r, p) in enumerate(outputs)
    ]
    questions = make_df(
        spark,
        "questions",
        [
            {"question_id": 1, "expected_answer": "a b z"},
            {"question_id": 2, "expected_answer": "?"},
        ],
    )
    scores = evaluation.evaluate_answers(
        make_df(spark, "agent_outputs", answers), questions, warehouse
    )
    expected = [
        (0, 1, 0.8, 0.5, True),
        (1, 1, 0.0, 0.4, False),
        (2, 1, 0.0, 0.0, False),
    ]
    assert_rows_equal(
        scores, [*expected, (3, 2, 1.0, None, None), (4, 9, 0.0, None, None)]
    )
    assert_rows_equal(
        warehouse.table("answer_report"),
        [(1, 3, 1, 2, 0), (2, 1, 0, 0, 1), (9, 1, 0, 0, 1)],
    )


def test_feedback_keeps_latest_vote_per_reviewer(spark, warehouse):
    ratings = [
        ("x", "bad", "old"),
        (None, "bad", " "),
        ("x", " Good ", None),
        None,
        ("x", "meh", "no"),
        (None, "BAD", "fix"),
    ]
    answers = [
        {"output_id": 1, "agent": "a", "ratings": ratings},
        {"agent": "a"},
        {"agent": "b", "ratings": []},
    ]
    answers += [{"agent": "c", "ratings": [("x", "good", "")]}] * 20
    summary = evaluation.collect_feedback(
        make_df(spark, "agent_outputs", answers), warehouse
    )
    assert_rows_equal(
        summary,
        [
            ("a", 2, 1, 1, 2, 1, False),
            ("b", 1, 0, 0, 0, 0, False),
            ("c", 20, 20, 20, 0, 0, True),
        ],
    )
    assert rows(
        warehouse.table("labelled_examples").where("agent = 'a'"),
        "verdict",
        "corrections",
    ) == [("bad", ["fix"])]


def test_router_generalizes_without_held_out_label_leakage(spark, data_dir, warehouse):
    (questions,) = read_tables(spark, data_dir, "questions")
    predictions = evaluation.train_router(questions, warehouse)
    held_out_rows = rows(
        predictions.join(questions, "question_id").where(
            "held_out AND route_label IS NOT NULL"
        ),
        "route",
        "route_label",
    )
    accuracy = sum(route == label for route, label in held_out_rows) / len(
        held_out_rows
    )
    assert accuracy >= 0.8
    assert warehouse.table(evaluation.ROUTER).first().accuracy == pytest.approx(
        accuracy
    )

    saved_model = evaluation.load_model(evaluation.ROUTER, warehouse)
    uppercased = learning.question_examples(
        questions.withColumn("question", upper("question"))
    )
    assert_rows_equal(
        learning.predict_routes(uppercased, saved_model).select(predictions.columns),
        rows(predictions),
    )
    relabelled = questions.withColumn(
        "route_label", expr("if(question_id % 5 = 0, 'both', route_label)")
    )
    assert_rows_equal(evaluation.train_router(relabelled, warehouse), rows(predictions))


@pytest.mark.parametrize(
    ("label", "expected"),
    [("Both", ("both", None)), ("quantitative", ("quantitative", 1.0))],
)
def test_router_handles_zero_or_one_valid_training_label(
    spark, warehouse, label, expected
):
    questions = make_df(
        spark, "questions", [(1, None, "Price?", label), (5, None, None, "qualitative")]
    )
    assert (
        rows(evaluation.train_router(questions, warehouse), "route", "confidence")
        == [expected] * 2
    )


def test_answer_model_ranks_held_out_answers(spark, data_dir, warehouse):
    outputs, questions = read_tables(spark, data_dir, "agent_outputs", "questions")
    answers = filter_by_kind(outputs, "answer")
    scored = rows(evaluation.train_answer_model(answers, questions, warehouse))
    good, bad = (
        [p for _, held_out, verdict, p in scored if held_out and verdict == label]
        for label in ("good", "bad")
    )
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert auc >= 0.8
    assert warehouse.table(
        evaluation.ANSWER_MODEL
    ).first().area_under_roc == pytest.approx(auc)

    masked_answers = answers.withColumn(
        "ratings", expr("if(output_id % 5 = 0, NULL, ratings)")
    )
    rescored = evaluation.train_answer_model(masked_answers, questions, warehouse)
    assert_rows_equal(
        rescored.select("output_id", "p_good"), [(row[0], row[3]) for row in scored]
    )


@pytest.mark.parametrize(("count", "p_good"), [(19, None), (20, 1.0)])
def test_answer_model_requires_twenty_training_examples(
    spark, warehouse, count, p_good
):
    answers = make_df(
        spark,
        "agent_outputs",
        [
            {"output_id": 5 * n + 1, "ratings": [("x", "good", None)]}
            for n in range(count)
        ],
    )
    assert set(
        rows(
            evaluation.train_answer_model(
                answers, make_df(spark, "questions", []), warehouse
            ),
            "p_good",
        )
    ) == {(p_good,)}
