"""Streaming jobs that maintain the profit-and-loss and budget tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from finloom.jobs.ledger import BudgetStore
from finloom.operators import budget, pnl
from finloom.operators.versions import add_totals
from finloom.session import ensure_min_partitions
from finloom.sources.incremental import AppendTable, MergeTable
from finloom.sources.location import Location
from finloom.streaming.job import StreamJob

log = logging.getLogger(__name__)


class PnlStream(StreamJob):
    """Appends raw rows to ``bronze`` and valid rows to ``silver``, and aggregates their revenue into ``gold``."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.bronze = AppendTable(folder / "pnl_bronze")
        self.silver = AppendTable(folder / "pnl_silver")
        self.gold = MergeTable(folder / "pnl_gold", pnl.GOLD_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.bronze.append(ensure_min_partitions(batch), batch_id)
        if not self.silver.holds(batch_id):
            drop_metrics = Observation()
            self.silver.append(
                pnl.silver(self.bronze.read_batch(batch_id), drop_metrics), batch_id
            )
            log.info(
                "Rows that constraints dropped from batch %d: %s",
                batch_id,
                drop_metrics.get,
            )
        self.gold.merge(
            pnl.gold(self.silver.read_batch(batch_id)),
            partial(add_totals, keys=pnl.GOLD_KEY),
            batch_id,
        )


class BudgetStream(StreamJob):
    """Merges revisions into the budget table, handling late, stale and duplicate records."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.store = BudgetStore(folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch, batch_id)

    def live_lines(self) -> DataFrame:
        return budget.live_lines(self.store.lines.read())


class BudgetTotalsStream(BudgetStream):
    """Also publishes each batch's change feed and uses it to incrementally update monthly cost center totals."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._totals = MergeTable(folder / "budget_totals", budget.TOTALS_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.store.merge_and_publish(batch, batch_id)
        self._totals.merge(
            budget.total_deltas(changes), budget.apply_movements, batch_id
        )

    def totals(self) -> DataFrame:
        return self._totals.read().withColumn(
            "over_budget", col("total_actual") - col("total_budget")
        )
