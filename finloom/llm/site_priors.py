"""Hierarchical empirical Bayes for the rate of good documents: paths shrink toward their host, hosts toward the corpus.

Each level is a beta-binomial model whose prior strength is estimated by the method of moments (Kleinman, 1973).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from finloom.operators.joins import lookup_join
from finloom.session import materialize

# Bounds on prior strength: the number of documents a site needs to carry the same weight as its parent.
WEAKEST, STRONGEST = 2.0, 1e9
# Clamp priors away from 0 and 1 so that evidence from the text can always outweigh them.
PRIOR_MARGIN = 0.01


def with_site_prior(scored_docs: DataFrame, global_prior: float) -> DataFrame:
    """Add ``site_prior``, the leave-one-out posterior mean rate of good documents on each row's path.

    ``scored_docs`` has the non-null keys ``host`` and ``path`` (unique across hosts), a nullable ``label``,
    and a ``text_score`` computed under ``global_prior``. A label counts as one observation. A score is
    weighted by the fraction of label variance that scores explain, so weak scores do not dilute labels.
    Per-site sums are partially aggregated before the shuffle, so a hot key costs nothing extra.
    """
    variance = global_prior * (1 - global_prior)
    is_unlabelled = col("label").isNull()
    residual = coalesce("label", "text_score") - global_prior
    path_stats = materialize(
        scored_docs.groupBy("host", "path").agg(
            count("label").alias("labelled"),
            count("*").alias("documents"),
            F.sum(residual).alias("path_excess"),
            F.sum((col("text_score") - global_prior) ** 2).alias("explained"),
        )
    )
    reliability = min(
        1.0,
        (path_stats.agg(F.sum("explained") / F.sum("documents")).first()[0] or 0.0)
        / variance,
    )
    effective_count = col("labelled") + reliability * (
        col("documents") - col("labelled")
    )
    path_stats = path_stats.select(
        "host", "path", "path_excess", effective_count.alias("path_seen")
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_excess").alias("host_excess"), *_moments("path", "host_seen")
        )
    )
    corpus_stats = host_stats.agg(
        F.sum("host_excess").alias("corpus_excess"), *_moments("host", "corpus_seen")
    )
    host_strength = _estimate_prior_strength(corpus_stats, "corpus", variance)
    path_strength = _estimate_prior_strength(host_stats, "host", variance)

    site_stats = lookup_join(
        path_stats, host_stats.select("host", "host_excess", "host_seen"), ["host"]
    ).drop("host")
    row_weight = when(is_unlabelled, reliability).otherwise(1.0)
    host_effect = (col("host_excess") - residual) / (
        col("host_seen") - row_weight + host_strength
    )
    path_effect = (col("path_excess") - residual + path_strength * host_effect) / (
        col("path_seen") - row_weight + path_strength
    )
    prior = greatest(
        lit(PRIOR_MARGIN), least(lit(1 - PRIOR_MARGIN), global_prior + path_effect)
    )
    return lookup_join(scored_docs, site_stats, ["path"]).select(
        *scored_docs.columns, prior.alias("site_prior")
    )


def _moments(level: str, total_name: str) -> list[Column]:
    """Return the aggregates over one parent's sites that ``_estimate_prior_strength`` requires."""
    effective_count = col(f"{level}_seen")
    residual = col(f"{level}_excess")
    return [
        F.sum(effective_count).alias(total_name),
        count_if(effective_count > 0).alias("children"),
        F.sum(try_divide(residual**2, effective_count)).alias("squared_excess"),
        F.sum(effective_count**2).alias("squared_seen"),
    ]


def _estimate_prior_strength(
    parent_stats: DataFrame, level: str, variance: float
) -> float:
    """Estimate the prior strength from the overdispersion of sites around their parents."""
    effective_count = col(f"{level}_seen")
    residual = col(f"{level}_excess")
    degrees_of_freedom = F.sum(col("children") - 1)
    dispersion = (
        F.sum(col("squared_excess") - residual**2 / effective_count) / variance
        - degrees_of_freedom
    )
    size = (
        F.sum(effective_count - col("squared_seen") / effective_count)
        - degrees_of_freedom
    )
    dispersion, size = (
        value or 0.0
        for value in parent_stats.where(effective_count > 0)
        .agg(dispersion, size)
        .first()
    )
    return (
        min(STRONGEST, max(WEAKEST, size / dispersion - 1))
        if min(dispersion, size) > 1e-6
        else STRONGEST
    )
