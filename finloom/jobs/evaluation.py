"""Jobs that evaluate assistant outputs and train models on human labels."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from finloom.operators import learning
from finloom.operators.answers import (
    labelled_examples,
    question_report,
    score_answers,
    summarize_feedback,
    tally_votes,
)
from finloom.operators.memo_checks import check_guidelines, guideline_report
from finloom.session import materialize
from finloom.sources.warehouse import Warehouse

ROUTER = "question_router"
ANSWER_MODEL = "answer_quality_model"


def grade_memos(memos_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``memo_grades`` and ``memo_guideline_report`` (violations per guideline), and return the grades."""
    grades_df = warehouse.replace("memo_grades", check_guidelines(memos_df))
    warehouse.replace("memo_guideline_report", guideline_report(grades_df))
    return grades_df


def evaluate_answers(
    answers_df: DataFrame, questions_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``answer_scores`` and ``answer_report`` (passes and failures per question), and return the scores."""
    scores_df = score_answers(answers_df, questions_df).select(
        "output_id", "question_id", "groundedness", "correctness", "passed"
    )
    stored_df = warehouse.replace("answer_scores", scores_df)
    warehouse.replace("answer_report", question_report(stored_df))
    return stored_df


def collect_feedback(answers_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``labelled_examples`` with rated answers and their corrections, and return a feedback summary."""
    votes_df = tally_votes(answers_df)
    warehouse.replace("labelled_examples", labelled_examples(votes_df))
    return summarize_feedback(votes_df)


def _save_model(
    name: str,
    model: LogisticRegressionModel | None,
    metrics_df: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Save a model to a new directory, then overwrite table ``name`` with its holdout metrics and ``model_path``."""
    path = None
    if model is not None:
        path = (warehouse.folder / name).fresh_child("model-").path
        model.save(path)
    warehouse.replace(
        name, metrics_df.withColumn("model_path", lit(path).cast("string"))
    )


def load_model(name: str, warehouse: Warehouse) -> LogisticRegressionModel | None:
    """Load the saved ``ROUTER`` or ``ANSWER_MODEL``, or return None if there were too few labels to train it."""
    path = warehouse.table(name).first().model_path
    return LogisticRegressionModel.load(path) if path else None


def train_router(questions_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train a question router, save it with its holdout accuracy, and predict a route for every question."""
    examples_df = materialize(learning.question_examples(questions_df))
    router = learning.fit_router(examples_df)
    predictions_df = learning.predict_routes(examples_df, router)
    _save_model(ROUTER, router, learning.evaluate_router(predictions_df), warehouse)
    return predictions_df.select("question_id", "held_out", "route", "confidence")


def train_answer_model(
    answers_df: DataFrame, questions_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train an answer quality model on human labels, save it with its holdout metrics, and score every answer."""
    examples_df = materialize(learning.answer_examples(answers_df, questions_df))
    model = learning.fit_answer_model(examples_df)
    predictions_df = learning.predict_answer_quality(examples_df, model)
    _save_model(
        ANSWER_MODEL, model, learning.evaluate_answer_model(predictions_df), warehouse
    )
    return predictions_df.select("output_id", "held_out", "verdict", "p_good")
