"""Queries that evaluate assistant memos and answers, and train models on human labels."""

from pyspark.sql import DataFrame, SparkSession

from finloom.functions.models import TextModel
from finloom.jobs import evaluation
from finloom.operators.answers import filter_by_kind
from finloom.operators.memo_checks import judge_memos, verify_citations
from finloom.sources.tables import read_table, read_text_table
from finloom.sources.warehouse import Warehouse


def _read_agent_outputs(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return filter_by_kind(read_text_table(spark, data_dir, "agent_outputs"), kind)


def check_memo_guidelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the format of each model-generated memo, and count violations per guideline."""
    return evaluation.grade_memos(
        _read_agent_outputs(spark, data_dir, "memo"), Warehouse.scratch(spark)
    )


def verify_memo_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the remarks each memo cites exist and contain the claimed figures."""
    return verify_citations(
        _read_agent_outputs(spark, data_dir, "memo"),
        read_text_table(spark, data_dir, "parsed_docs"),
    )


def judge_memo_quality(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Judge whether each memo follows the guidelines and is grounded in its transcript, with a rationale."""
    return judge_memos(
        _read_agent_outputs(spark, data_dir, "memo"),
        read_text_table(spark, data_dir, "parsed_docs"),
        model,
    )


def evaluate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every answer for groundedness and correctness, and report passes per question."""
    answers_df = _read_agent_outputs(spark, data_dir, "answer")
    questions_df = read_table(spark, data_dir, "questions")
    return evaluation.evaluate_answers(
        answers_df, questions_df, Warehouse.scratch(spark)
    )


def summarize_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each assistant's ratings and corrections, and store the labelled examples."""
    return evaluation.collect_feedback(
        _read_agent_outputs(spark, data_dir, "answer"), Warehouse.scratch(spark)
    )


def learn_question_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a router on labelled questions, and predict a route for every question."""
    return evaluation.train_router(
        read_text_table(spark, data_dir, "questions"), Warehouse.scratch(spark)
    )


def learn_answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on good and bad ratings, and predict a rating for every answer."""
    answers_df = _read_agent_outputs(spark, data_dir, "answer")
    questions_df = read_table(spark, data_dir, "questions")
    return evaluation.train_answer_model(
        answers_df, questions_df, Warehouse.scratch(spark)
    )
