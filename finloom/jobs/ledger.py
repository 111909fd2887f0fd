"""Jobs that build the profit-and-loss tables and merge revisions into the budget table."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import isnull

from finloom.jobs.ingestion import DATA_SETS
from finloom.operators import budget, pnl
from finloom.sources.csv_files import read_bronze_csv, read_raw_csv
from finloom.sources.incremental import AppendTable, MergeTable
from finloom.sources.landing import Landing
from finloom.sources.location import Location
from finloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUSTOMER_MASTER = "customer_product_dim_raw"


def build_silver(
    bronze_df: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite ``pnl_silver`` and return it with the number of rows dropped by each constraint."""
    observation = Observation()
    silver_df = warehouse.replace("pnl_silver", pnl.silver(bronze_df, observation))
    for constraint, count in observation.get.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "Constraint %s dropped %d rows",
            constraint,
            count,
        )
    return silver_df, observation.get


def run_medallion(landing: Landing, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild ``pnl_bronze`` from the uploaded files, then ``pnl_silver`` and ``pnl_gold`` from the preceding layer."""
    raw_df = read_bronze_csv(landing, landing.data_set("pnl_raw"), DATA_SETS["pnl_raw"])
    bronze_df = warehouse.replace("pnl_bronze", raw_df)
    silver_df, _ = build_silver(bronze_df, warehouse)
    return {
        "pnl_bronze": bronze_df,
        "pnl_silver": silver_df,
        "pnl_gold": warehouse.replace("pnl_gold", pnl.gold(silver_df)),
    }


def build_clean_gold(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``pnl_clean_silver``, ``pnl_quarantine`` and ``pnl_clean_gold``, and return the gold table."""
    lines_df = pnl.clean_lines(raw_df)
    # A single write partitioned by ``accepted`` produces both tables, so deduplication runs only once.
    staging_dir = warehouse.stage(
        "pnl_clean_silver",
        lines_df.withColumn("accepted", isnull("rejected_by")),
        ["accepted"],
    )
    warehouse.publish("pnl_quarantine", staging_dir / "accepted=false", lines_df.schema)
    warehouse.publish(
        "pnl_clean_silver",
        staging_dir / "accepted=true",
        lines_df.drop("rejected_by").schema,
    )
    return warehouse.replace(
        "pnl_clean_gold",
        pnl.aggregate_gold_revenue(warehouse.table("pnl_clean_silver")),
    )


def enrich_from_master(raw_df: DataFrame, landing: Landing) -> DataFrame:
    """Enrich the silver rows with customer names, industries and product families from the uploaded master data."""
    master_df = read_raw_csv(
        landing, landing.data_set(CUSTOMER_MASTER), DATA_SETS[CUSTOMER_MASTER]
    )
    return pnl.with_customer_master(
        pnl.silver(raw_df).select("line_id", "customer", "product", "revenue_amount"),
        master_df,
    )


class BudgetStore:
    """The budget table and its change data feed, which downstream jobs can consume as a stream."""

    def __init__(self, folder: Location):
        self.lines = MergeTable(folder / "budget", budget.LINE_KEY)
        self.changes = AppendTable(folder / "budget_changes")

    def merge(self, revisions_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge revisions, which may be stale or duplicated, and return the updated table."""
        self.lines.merge(revisions_df, budget.apply_revisions, batch_id)
        return self.lines.read()

    def merge_and_publish(self, revisions_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of revisions, then publish and return the resulting row-level changes.

        Changes are read from the stored merge output, so retrying a batch that failed between the
        two steps publishes the same changes.
        """
        if not self.changes.holds(batch_id):
            self.merge(revisions_df, batch_id)
            self.changes.append(
                budget.amount_changes(*self.lines.changes(batch_id)), batch_id
            )
        return self.changes.read_batch(batch_id)
