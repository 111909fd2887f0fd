"""Assemble the metrics and citations an assistant needs to answer a research question."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from finloom.functions.columns import non_null_array
from finloom.operators.filings import latest_filings
from finloom.operators.joins import lookup_join


def company_figures(
    prices: DataFrame, filings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each ticker's maximum closing price, with revenue and debt from its latest filing."""
    max_closes = prices.groupBy(col("company_name").alias("ticker")).agg(
        F.max("price_close").alias("max_close")
    )
    financials = latest_filings(
        filings, companies, "total_revenue", "long_term_debt"
    ).drop("filing_id", "fiscal_year")
    return max_closes.join(financials, "ticker", "full")


def build_evidence_packs(
    routes: DataFrame, metrics: DataFrame, mentions: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return the metrics, citations and ``sources`` for each question and company, based on the question's route.

    A question that mentions no company yields one row with no evidence.
    """
    keys = ["question_id", "ticker"]
    citation = struct("hit_rank", concat_ws(":", "doc_id", "chunk_no").alias("text"))
    citations = hits.groupBy(*keys).agg(
        sort_array(collect_list(citation))["text"].alias("citations")
    )
    questions = (
        routes.select("question_id", "route")
        .join(mentions, "question_id", "left")
        .join(citations, keys, "left")
    )
    route = col("route")
    packs = lookup_join(questions, metrics, ["ticker"]).select(
        *keys,
        "route",
        *(
            when(route != "qualitative", col(name)).alias(name)
            for name in metrics.columns
            if name != "ticker"
        ),
        coalesce(when(route != "quantitative", col("citations")), array()).alias(
            "citations"
        ),
    )
    sources = non_null_array(
        when(isnotnull("max_close"), "prices"),
        when(isnotnull("total_revenue") | isnotnull("long_term_debt"), "filings"),
        when(size("citations") > 0, "documents"),
    )
    return packs.withColumn("sources", sources)
