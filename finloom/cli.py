"""Run a query, a batch job or a streaming job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from finloom.jobs import documents, ingestion, refresh
from finloom.jobs.knowledge_index import KnowledgeIndex
from finloom.jobs.ledger import run_medallion
from finloom.plans import (
    corpus,
    fundamentals,
    ledger,
    market,
    quality,
    quarterly,
    research,
    streams,
    vectors,
)
from finloom.session import build_session
from finloom.sources.landing import Landing
from finloom.sources.location import Location
from finloom.sources.tables import read_table, stream_table
from finloom.sources.warehouse import Warehouse
from finloom.streaming.answers import AnswerQualityStream
from finloom.streaming.documents import ExtractionStream, IndexStream
from finloom.streaming.job import StreamJob
from finloom.streaming.ledger import BudgetStream, BudgetTotalsStream, PnlStream
from finloom.streaming.trades import DailyPriceStream, MessageStream
from finloom.streaming.uploads import (
    LOAN_TYPES,
    LOANS_DATASET,
    CsvMergeStream,
    TypedCsvStream,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ledger,
        market,
        fundamentals,
        quarterly,
        corpus,
        research,
        quality,
        vectors,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
LANDING_JOBS = {
    "ingest": ingestion.run_ingestion,
    "quarantine": ingestion.quarantine_records,
    "refresh": refresh.run_daily_refresh,
    "pnl": run_medallion,
    "pages": documents.parse_collections,
    "layout": documents.parse_layouts,
    "filings": documents.extract_filings,
    "index": lambda landing, warehouse: KnowledgeIndex(warehouse).build(landing),
}
# Streaming jobs that read from a source table, as (job class, table name).
TABLE_STREAMS = {
    "pnl": (PnlStream, "pnl_raw"),
    "budget": (BudgetStream, "budget_revisions"),
    "budget-totals": (BudgetTotalsStream, "budget_revisions"),
    "messages": (MessageStream, "tick_messages"),
    "daily-prices": (DailyPriceStream, "tick_messages"),
    "index": (IndexStream, "parsed_docs"),
}
OTHER_STREAMS = ("answers", "reports", "loan-uploads", "pnl-uploads")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28} {_docstring_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](build_session(options.master), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=40)


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.schema, options.location)
    result = LANDING_JOBS[options.name](Landing(spark, options.landing), warehouse)
    (result if isinstance(result, DataFrame) else warehouse.inventory()).show(
        options.rows, truncate=40
    )


def _open_stream(
    name: str, source: str, target: Location
) -> tuple[StreamJob, DataFrame]:
    spark = target.spark
    if name in TABLE_STREAMS:
        job, table = TABLE_STREAMS[name]
        return job(target), stream_table(spark, source, table)
    if name == "answers":
        job = AnswerQualityStream(target, read_table(spark, source, "questions"))
        return job, stream_table(spark, source, "agent_outputs")
    landing = Landing(spark, source)
    if name == "reports":
        job = ExtractionStream(target, landing)
    elif name == "loan-uploads":
        job = TypedCsvStream(target, landing, LOANS_DATASET, LOAN_TYPES)
    else:
        job = CsvMergeStream(target, landing)
    return job, job.arrivals()


def _run_stream(options: argparse.Namespace) -> None:
    job, stream_df = _open_stream(
        options.name,
        options.source,
        Location(build_session(options.master), options.target),
    )
    if options.every:
        job.start(stream_df, options.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="finloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run a query over the source tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help="folder of source tables")
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    query_parser.set_defaults(run=_run_query)

    job_parser = subparsers.add_parser(
        "job", help="run a batch job from a landing folder into a schema"
    )
    job_parser.add_argument("name", choices=LANDING_JOBS)
    job_parser.add_argument(
        "--landing", required=True, help="folder that uploads arrive in"
    )
    job_parser.add_argument(
        "--schema", required=True, help="schema to write the tables to"
    )
    job_parser.add_argument(
        "--location", help="folder of the schema; by default the catalog's own"
    )
    job_parser.set_defaults(run=_run_job)

    for subparser in (query_parser, job_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )

    stream_parser = subparsers.add_parser(
        "stream", help="bring a streaming job's tables up to date"
    )
    stream_parser.add_argument("name", choices=[*TABLE_STREAMS, *OTHER_STREAMS])
    stream_parser.add_argument(
        "--source",
        required=True,
        help="folder of source tables, or landing folder for files",
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 hour"'
    )
    stream_parser.set_defaults(run=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("finloom").setLevel(logging.INFO)
    options.run(options)
