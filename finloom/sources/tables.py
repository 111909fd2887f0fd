"""Schemas and readers for the source tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from finloom.session import ensure_min_partitions
from finloom.sources.location import Location, escape_glob

SCHEMAS = {
    "pnl_raw": """
        line_id string, period string, business_segment string, region string, customer string,
        product string, revenue string, cogs string, remark string, ingested_at timestamp""",
    "budget_revisions": """
        delivery_id bigint, cost_center string, account string, period string, version_no int,
        budget_amount decimal(18,2), actual_amount decimal(18,2), is_deleted boolean,
        received_at timestamp""",
    "companies": """
        ticker string, display_name string, aliases array<string>, trailing_pe double, forward_pe double,
        enterprise_to_ebitda double, market_cap bigint, beta double""",
    "feed_bars": """
        ticker string, bar_time string, open_px double, high_px double, low_px double, close_px double,
        volume double, fetched_at timestamp""",
    "ticker_prices": """
        date date, company_name string, price_open double, price_close double, volume bigint,
        pe_trailing double, pe_forward double, ev_ebitda double, market_cap bigint, beta double""",
    "tick_messages": """
        topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary,
        sent_at timestamp""",
    "filings_wide": """
        filing_id bigint, stock_symbol string, fiscal_year int, filed_on date, total_revenue decimal(18,2),
        net_income decimal(18,2), total_assets decimal(18,2), long_term_debt decimal(18,2),
        cash_and_cash_equivalents decimal(18,2), r_and_d_expense decimal(18,2), total_employees bigint""",
    "earnings_facts": """
        fact_id bigint, ticker string, fiscal_year int, fiscal_quarter int, kind string, segment string,
        metric string, amount decimal(18,4), low_amount decimal(18,4), high_amount decimal(18,4),
        unit string, issued_on date""",
    "parsed_docs": """
        doc_id bigint, doc_type string, ticker string, fiscal_year int, fiscal_quarter int,
        ingested_at timestamp, text string""",
    "questions": """
        question_id bigint, asked_at timestamp, question string, route_label string,
        expected_answer string""",
    "agent_outputs": """
        output_id bigint, kind string, agent string, doc_id bigint, question_id bigint,
        created_at timestamp, response string, passages array<string>,
        ratings array<struct<reviewer: string, rating: string, correction: string>>""",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# By default, file streams skip files a week older than the newest one; raise maxFileAge to keep late arrivals.
# The byte limit splits a backlog into micro-batches, so at most one is reprocessed after a failure.
FILE_STREAM_OPTIONS = {"maxFileAge": "365000d", "maxBytesPerTrigger": str(256 * 2**30)}


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the storage location of a source table."""
    return Location(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with enough partitions to use all cores, for compute-heavy row processing."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # File streams reject a path to a single file, but accept a glob that matches it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
