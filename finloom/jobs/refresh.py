"""Daily refresh job. Scheduling is left to the cluster's scheduler."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from finloom.jobs.documents import extract_filings
from finloom.jobs.ledger import run_medallion
from finloom.session import run_concurrently
from finloom.sources.landing import Landing
from finloom.sources.location import Journal
from finloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Task = Callable[[Landing, Warehouse], Mapping[str, DataFrame]]
TASKS: dict[str, Task] = {
    "finance_etl": run_medallion,
    "filing_extraction": extract_filings,
}
REPORT = pa.schema(
    {
        "table_name": pa.string(),
        "task_no": pa.int32(),
        "task": pa.string(),
        "row_count": pa.int64(),
        "status": pa.string(),
    }
)


def refresh_journal(warehouse: Warehouse) -> Journal:
    """Return the journal that records the status and timestamp of every refresh task attempt."""
    return Journal(warehouse.folder / "_refresh")


def run_daily_refresh(
    landing: Landing, warehouse: Warehouse, tasks: Mapping[str, Task] = TASKS
) -> DataFrame:
    """Run the tasks sequentially, stopping at the first failure, and return a report of the tables written.

    If the previous run is incomplete, resume from its unfinished task, regardless of when it ran.
    Otherwise, rerun all tasks to pick up files that have landed since.
    """
    journal = refresh_journal(warehouse)
    completed = (journal.latest() or {"done": {}})["done"]
    if completed.keys() >= tasks.keys():
        completed = {}

    def record_status(task: str, status: str, error: str | None = None) -> None:
        journal.append(
            {
                "task": task,
                "status": status,
                "error": error,
                "at": datetime.now(UTC).isoformat(),
                "done": completed,
            }
        )
        log.info("Task %s: %s", task, status)

    for name in [name for name in tasks if name not in completed]:
        try:
            tables = tasks[name](landing, warehouse)
            completed[name] = dict(
                zip(
                    tables,
                    run_concurrently(
                        landing.spark, [df.count for df in tables.values()]
                    ),
                )
            )
        except Exception as exc:
            record_status(name, "failed", repr(exc))
            raise
        record_status(name, "done")

    report = [
        {
            "table_name": table,
            "task_no": task_no,
            "task": name,
            "row_count": row_count,
            "status": "done",
        }
        for task_no, name in enumerate(tasks, start=1)
        for table, row_count in completed[name].items()
    ]
    return landing.spark.createDataFrame(pa.Table.from_pylist(report, REPORT))
