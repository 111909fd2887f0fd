"""Queries over parsed documents: field extraction, chunking, risks, themes and memos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finloom.functions.models import TextModel
from finloom.functions.text import total_term_count
from finloom.jobs.documents import write_field_proposal
from finloom.jobs.memos import write_complete_memos, write_memos
from finloom.operators import documents, extraction, facts, guidance, transcripts
from finloom.operators.answers import filter_by_kind
from finloom.operators.investment_view import investment_views
from finloom.operators.prose_extraction import extract_from_prose
from finloom.sources.location import Location
from finloom.sources.tables import read_table, read_text_table
from finloom.sources.warehouse import Warehouse


def _read_annual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_by_doc_type(
        read_text_table(spark, data_dir, "parsed_docs"), documents.ANNUAL_FILING
    )


def _read_earnings_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_by_doc_type(
        read_text_table(spark, data_dir, "parsed_docs"), documents.EARNINGS_CALL
    )


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's most recent document of each type."""
    return documents.latest_documents(read_table(spark, data_dir, "parsed_docs"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into overlapping chunks with section and position metadata."""
    return documents.chunk_documents(read_text_table(spark, data_dir, "parsed_docs"))


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk so that cosine similarity reflects term overlap between chunks."""
    embedded_df = documents.embed_chunks(chunk_documents(spark, data_dir))
    return embedded_df.select(
        "doc_id",
        "chunk_no",
        total_term_count(col("chunk_text")).alias("term_count"),
        "embedding",
    )


def top_disclosed_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first three risks in each company's latest annual filing."""
    return documents.top_disclosed_risks(read_table(spark, data_dir, "parsed_docs"))


def propose_extraction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an extraction schema for each document type, and write it as JSON."""
    output_dir = Location.scratch(spark, "proposal").path
    return write_field_proposal(
        read_text_table(spark, data_dir, "parsed_docs"), output_dir
    ).drop("label")


def extract_filing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key financial fields from the labelled lines of each annual filing."""
    return extraction.extract_fields(
        _read_annual_filings(spark, data_dir).select("doc_id", "text")
    )


def extract_fields_from_prose(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Extract figures from free text or nonstandard layouts in annual filings, optionally using a model."""
    return extract_from_prose(_read_annual_filings(spark, data_dir), model=model)


def responses_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten an extraction model's JSON responses into a wide table with one typed row per response."""
    responses_df = filter_by_kind(
        read_text_table(spark, data_dir, "agent_outputs"), "extraction"
    )
    wide_df = extraction.responses_to_wide(responses_df.select("output_id", "response"))
    return Warehouse.scratch(spark).replace("responses_wide", wide_df)


def transcript_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract remarks on growth, headwinds, costs and capital allocation, with citations."""
    return transcripts.transcript_themes(_read_earnings_calls(spark, data_dir))


def transcript_guidance_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract guidance ranges from earnings calls, with midpoints and citations."""
    return transcripts.guidance_ranges(_read_earnings_calls(spark, data_dir))


def spoken_guidance_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each guidance range from an earnings call with the next quarter's actuals."""
    current_facts_df = facts.current_facts(
        read_table(spark, data_dir, "earnings_facts")
    )
    return guidance.spoken_guidance_vs_actual(
        _read_earnings_calls(spark, data_dir), current_facts_df
    )


def analyst_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with a six-section memo for every earnings call."""
    return write_memos(
        _read_earnings_calls(spark, data_dir),
        read_table(spark, data_dir, "earnings_facts"),
        Warehouse.scratch(spark),
    )


def complete_analyst_memos(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Write memos that also include a decision, catalysts, risks, revenue effects, unit economics and sources."""
    facts_df = read_table(spark, data_dir, "earnings_facts")
    return write_complete_memos(
        _read_earnings_calls(spark, data_dir), facts_df, Warehouse.scratch(spark), model
    )


def memo_investment_view(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Generate an investment view per earnings call with reasons, catalysts and risks, optionally using a model."""
    return investment_views(_read_earnings_calls(spark, data_dir), model)
