"""Budget lines and their revisions.

Deleted lines stay in the stored table as tombstones, flagged with ``is_deleted``. Otherwise, a stale
revision arriving after the delete would reinsert the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from finloom.operators.joins import null_safe_join
from finloom.operators.versions import add_totals, table_changes, upsert

LINE_KEY = ["cost_center", "account", "period"]
VERSION_ORDER = ["version_no", "received_at", "delivery_id"]
AMOUNT_COLUMNS = ["budget_amount", "actual_amount"]
TOTALS_KEY = ["cost_center", "period"]


def apply_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert a batch of revisions into the stored table. Revisions may arrive out of order."""
    return upsert(stored, revisions, LINE_KEY, VERSION_ORDER)


def live_lines(stored: DataFrame) -> DataFrame:
    """Return the current budget lines, excluding tombstones."""
    return stored.where(~col("is_deleted").eqNullSafe(True)).select(
        *LINE_KEY, "delivery_id", "version_no", *AMOUNT_COLUMNS
    )


def merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each live line after a merge as ``inserted``, ``updated`` or ``kept``."""
    previous_lines = live_lines(before).select(
        *LINE_KEY, col("delivery_id").alias("earlier_delivery")
    )
    previous_id = col("earlier_delivery")
    outcome = (
        when(previous_id.isNull(), "inserted")
        .when(previous_id == col("delivery_id"), "kept")
        .otherwise("updated")
    )
    joined = null_safe_join(live_lines(after), previous_lines, LINE_KEY, "left")
    return joined.withColumn("outcome", outcome).drop("earlier_delivery")


def amount_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return row changes between two snapshots of the stored table, ignoring new versions with unchanged amounts."""
    return table_changes(
        *(
            live_lines(snapshot).select(*LINE_KEY, *AMOUNT_COLUMNS)
            for snapshot in (before, after)
        ),
        LINE_KEY
    )


def total_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate row changes into net deltas to each cost center's monthly totals."""
    sign = when(col("change_type").isin("insert", "update_after"), 1).otherwise(-1)

    def signed_sum(column: str) -> Column:
        return F.sum(sign * coalesce(column, lit(0))).cast("decimal(28,2)")

    return changes.groupBy(*TOTALS_KEY).agg(
        F.sum(sign).alias("live_lines"),
        signed_sum("budget_amount").alias("total_budget"),
        signed_sum("actual_amount").alias("total_actual"),
    )


def apply_movements(totals: DataFrame, movements: DataFrame) -> DataFrame:
    """Add the deltas in ``movements`` to the totals, dropping groups with no live lines left."""
    return add_totals(totals, movements, TOTALS_KEY).where(col("live_lines") > 0)
