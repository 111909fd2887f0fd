"""Queries over research questions: scoping, routing, retrieval, evidence and answer generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finloom.functions.models import TextModel
from finloom.operators import evidence, questions, retrieval
from finloom.operators.answers import score_answers
from finloom.operators.cited_answers import (
    build_cited_answers,
    extract_claims,
    figure_statements,
)
from finloom.operators.documents import chunk_documents
from finloom.operators.prices import scan_prices
from finloom.session import ensure_min_partitions
from finloom.sources.tables import read_table, read_tables, read_text_table


def _retrieve_mentions_and_hits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    companies_df, documents_df = read_tables(
        spark, data_dir, "companies", "parsed_docs"
    )
    return retrieval.retrieve(
        read_text_table(spark, data_dir, "questions"), companies_df, documents_df
    )


def scope_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the covered companies mentioned in each question."""
    questions_df = read_text_table(spark, data_dir, "questions")
    return questions.scope_questions(
        questions_df, read_table(spark, data_dir, "companies")
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question by keyword to structured data, documents or both."""
    return questions.route_questions(read_table(spark, data_dir, "questions"))


def retrieve_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve and cite the top passages for each question from the mentioned companies' latest documents."""
    return retrieval.retrieval_report(
        read_table(spark, data_dir, "questions"),
        *_retrieve_mentions_and_hits(spark, data_dir)
    )


def search_corpus_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full corpus for each question, across all companies and years."""
    chunks_df = chunk_documents(read_text_table(spark, data_dir, "parsed_docs"))
    return retrieval.search_corpus(
        read_text_table(spark, data_dir, "questions"), chunks_df
    )


def question_evidence_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the figures and citations required by each question's route, per company."""
    prices_df, filings_df, companies_df = read_tables(
        spark, data_dir, "ticker_prices", "filings_wide", "companies"
    )
    figures_df = evidence.company_figures(
        scan_prices(prices_df), filings_df, companies_df
    )
    return evidence.build_evidence_packs(
        route_questions(spark, data_dir),
        figures_df,
        *_retrieve_mentions_and_hits(spark, data_dir)
    )


def write_cited_answers(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Generate a text answer with citations for each question, declining those that mention no covered company."""
    prices_df, filings_df, companies_df = read_tables(
        spark, data_dir, "ticker_prices", "filings_wide", "companies"
    )
    statements_df = figure_statements(
        scan_prices(ensure_min_partitions(prices_df)), filings_df, companies_df
    )
    questions_df = read_text_table(spark, data_dir, "questions")
    documents_df = read_table(spark, data_dir, "parsed_docs")
    return build_cited_answers(
        questions_df, companies_df, statements_df, documents_df, model
    )


def score_cited_answers(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Score generated answers for groundedness in their evidence and correctness against the expected answers."""
    answers_df = write_cited_answers(spark, data_dir, model).withColumn(
        "response", extract_claims(col("answer"))
    )
    scored_df = score_answers(answers_df, read_table(spark, data_dir, "questions"))
    return scored_df.select(
        "question_id", "status", "sources", "groundedness", "correctness", "passed"
    )
