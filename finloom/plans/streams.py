"""Queries that run a streaming job until it has processed all available source files."""

from pyspark.sql import DataFrame, SparkSession

from finloom.sources.location import Location
from finloom.sources.tables import read_table, stream_table
from finloom.streaming.answers import AnswerQualityStream
from finloom.streaming.documents import IndexStream
from finloom.streaming.ledger import BudgetStream, BudgetTotalsStream, PnlStream
from finloom.streaming.trades import DailyPriceStream, MessageStream


def stream_pnl_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the bronze, silver and gold profit-and-loss tables, and return the gold table."""
    job = PnlStream(Location.scratch(spark, "pnl"))
    job.catch_up(stream_table(spark, data_dir, "pnl_raw"))
    return job.gold.read()


def stream_budget_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into the budget table, handling late, stale and duplicate records."""
    job = BudgetStream(Location.scratch(spark, "budget"))
    job.catch_up(stream_table(spark, data_dir, "budget_revisions"))
    return job.live_lines()


def stream_budget_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain budget vs. actual totals per cost center and month from the budget table's change feed."""
    job = BudgetTotalsStream(Location.scratch(spark, "budget"))
    job.catch_up(stream_table(spark, data_dir, "budget_revisions"))
    return job.totals()


def land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each trade message exactly once, with typed columns and its source offset."""
    job = MessageStream(Location.scratch(spark, "messages"))
    job.catch_up(stream_table(spark, data_dir, "tick_messages"))
    return job.messages.read().drop("raw_value", "sent_on")


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate trade messages into each ticker's daily open, close and volume."""
    job = DailyPriceStream(Location.scratch(spark, "trades"))
    job.catch_up(stream_table(spark, data_dir, "tick_messages"))
    return job.prices()


def stream_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the search index with new and re-uploaded documents."""
    job = IndexStream(Location.scratch(spark, "index"))
    job.catch_up(stream_table(spark, data_dir, "parsed_docs"))
    return job.index.read().select(
        "doc_id", "chunk_no", "ticker", "doc_type", "section", "word_count"
    )


def stream_answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score answers as they are logged, and return quality metrics per assistant and day."""
    job = AnswerQualityStream(
        Location.scratch(spark, "answers"), read_table(spark, data_dir, "questions")
    )
    job.catch_up(stream_table(spark, data_dir, "agent_outputs"))
    return job.daily_quality()
