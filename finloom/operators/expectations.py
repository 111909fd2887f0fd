"""Row-level data quality expectations: enforcement, pass/fail counts and rejection reasons."""

import operator
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from finloom.functions.numbers import ratio

# Rule name -> predicate, as a Column or SQL expression. A null result counts as a failure.
Rules = Mapping[str, Column | str]


def _rule_predicates(rules: Rules) -> dict[str, Column]:
    predicates = {
        name: expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }
    return {name: predicate.eqNullSafe(True) for name, predicate in predicates.items()}


def expect_or_drop(
    df: DataFrame, rules: Rules, observation: Observation | None = None
) -> DataFrame:
    """Drop rows that fail any rule. ``observation`` collects per-rule failure counts in the same pass."""
    predicates = _rule_predicates(rules)
    if observation is not None:
        df = df.observe(
            observation,
            *(count_if(~passed).alias(name) for name, passed in predicates.items()),
        )
    return df.where(reduce(operator.and_, predicates.values(), lit(True)))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null if all rules pass."""
    return coalesce(
        *(when(~passed, name) for name, passed in _rule_predicates(rules).items())
    )


def expectation_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that pass and fail each rule in a single scan."""
    results = [
        struct(lit(name).alias("rule_name"), count_if(passed).alias("passed_rows"))
        for name, passed in _rule_predicates(rules).items()
    ]
    counts = df.agg(array(*results).alias("results"), count("*").alias("total"))
    failed = col("total") - col("passed_rows")
    return counts.select(inline("results"), "total").select(
        "rule_name",
        "passed_rows",
        failed.alias("failed_rows"),
        ratio(failed, col("total")).alias("failed_share"),
    )


def conform_schema(
    df: DataFrame, schema: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. A null in a ``required`` column fails the job."""

    def conform_column(name: str, data_type: str) -> Column:
        value = col(name).cast(data_type)
        if name in required:
            value = coalesce(value, raise_error(f"Column {name} must not be null"))
        return value.alias(name)

    return df.select(
        *(conform_column(name, data_type) for name, data_type in schema.items())
    )


def add_lineage_columns(
    df: DataFrame, source: Column | str, job: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add lineage columns for the source, ingestion timestamp and job name."""
    ingested_at = current_timestamp() if timestamp is None else lit(timestamp)
    return df.withColumns(
        {
            "_ingestion_source": lit(source),
            "_ingested_at": ingested_at,
            "_pipeline": lit(job),
        }
    )
