"""Write analyst memos and their source memo lines to the warehouse."""

from pyspark.sql import DataFrame

from finloom.functions.models import TextModel
from finloom.operators.investment_view import investment_views
from finloom.operators.memo_lines import memo_lines
from finloom.operators.memos import build_memos
from finloom.sources.warehouse import Warehouse


def write_memos(
    calls_df: DataFrame, facts_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``analyst_memos`` and ``analyst_memo_lines``; the latter includes lines truncated from the memos."""
    lines_df = warehouse.replace("analyst_memo_lines", memo_lines(facts_df))
    return warehouse.replace("analyst_memos", build_memos(calls_df, lines_df))


def write_complete_memos(
    calls_df: DataFrame,
    facts_df: DataFrame,
    warehouse: Warehouse,
    model: TextModel | None = None,
) -> DataFrame:
    """Overwrite ``complete_memos`` and ``complete_memo_lines``, adding investment views, unit economics and sources."""
    lines_df = warehouse.replace(
        "complete_memo_lines", memo_lines(facts_df, detailed=True)
    )
    return warehouse.replace(
        "complete_memos",
        build_memos(calls_df, lines_df, investment_views(calls_df, model)),
    )
