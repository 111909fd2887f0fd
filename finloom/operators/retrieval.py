"""Passage retrieval, scored by cosine similarity between question and passage term counts."""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from finloom.functions.columns import value_counts, value_hash
from finloom.functions.term_counts import Scored, best_of_all, listed_pairs
from finloom.functions.text import term_hashes
from finloom.operators.audits import AUDIT_GROWTH, FIRST_AUDIT, attained_share
from finloom.operators.documents import chunk_documents, latest_documents
from finloom.operators.joins import join_tiles, lookup_join, tile_hot_keys
from finloom.operators.ordering import top_per_key
from finloom.operators.questions import company_mentions
from finloom.session import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    get_shuffle_partitions,
    get_task_slots,
)

log = logging.getLogger(__name__)

PASSAGE_KEY = ["doc_id", "chunk_no"]
MAX_HITS = 5
MIN_SCORE = 0.1

INITIAL_DEPTH = 8
DEPTH_STEP = 4
SEARCH_QUALITY = 0.87
FAVOURITES = 10_000
BLOCK_QUESTIONS = 4_096
TILE_DEPTH = 8


@dataclass(frozen=True)
class Shortlists:
    """Candidate passages: the top ``depth`` per term (``champions``) plus popular passages (``favourites``)."""

    depth: int
    champions: DataFrame
    favourites: Broadcast | None = None


def _with_term_counts(rows: DataFrame, text: str, counts_col: str) -> DataFrame:
    """Replace the ``text`` column with term counts in ``counts_col`` and add their squared L2 norm."""
    squared_norm = aggregate(
        map_values(counts_col), lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    term_counts = rows.withColumn(counts_col, value_counts(term_hashes(col(text))))
    return term_counts.withColumn(f"{counts_col}_squares", squared_norm).drop(text)


def count_question_terms(questions: DataFrame) -> DataFrame:
    """Return the ID and term counts of each question."""
    return _with_term_counts(
        questions.select("question_id", "question"), "question", "asked"
    )


def count_passage_terms(chunks: DataFrame, *, with_heading: bool = False) -> DataFrame:
    """Replace each chunk's text with its term counts, optionally including its section heading."""
    if with_heading:
        chunks = chunks.withColumn(
            "chunk_text", concat_ws(" ", "section", "chunk_text")
        )
    return _with_term_counts(
        chunks.drop("word_offset", "word_count"), "chunk_text", "held"
    )


def _postings(term_counts: DataFrame, counts_col: str, *keys: str) -> DataFrame:
    return term_counts.select(
        *keys,
        f"{counts_col}_squares",
        explode(counts_col).alias("term", f"{counts_col}_count"),
    )


def _cosine(dot_product: Column) -> Column:
    """Compute cosine similarity with a single division of whole numbers, so equal scores tie exactly as doubles."""
    return sqrt(F.pow(dot_product, 2) / (col("asked_squares") * col("held_squares")))


def _sum_matches(matches: DataFrame, *kept: str) -> DataFrame:
    """Aggregate matching postings into a ``score`` for each question-passage pair."""
    pairs = matches.groupBy(
        "question_id", *kept, *PASSAGE_KEY, "asked_squares", "held_squares"
    )
    scored = pairs.agg(
        _cosine(F.sum(col("asked_count").cast("bigint") * col("held_count"))).alias(
            "score"
        )
    )
    return scored.drop("asked_squares", "held_squares")


def _top_hits(scored: DataFrame, limit: int, *group_cols: str) -> DataFrame:
    return top_per_key(
        scored,
        ["question_id", *group_cols],
        [desc("score"), *PASSAGE_KEY],
        limit,
        "hit_rank",
    )


def current_passages(documents: DataFrame) -> DataFrame:
    """Return the chunks of each company's latest document of each type.

    Documents are chunked in their input partitions, unless there are too few partitions to use every core.
    """
    spark = documents.sparkSession
    latest = latest_documents(documents, "text")
    if documents.rdd.getNumPartitions() < get_task_slots(spark):
        latest = latest.repartition(get_shuffle_partitions(spark), "doc_id")
    return chunk_documents(latest, ["ticker", "doc_id", "doc_type"])


def company_hits(
    question_terms: DataFrame,
    mentions: DataFrame,
    passage_terms: DataFrame,
    limit: int = MAX_HITS,
    min_score: float = MIN_SCORE,
    per_company: bool = False,
) -> DataFrame:
    """Return each question's exact top passages from the companies it mentions, overall or ``per_company``.

    The inputs are the materialized results of ``count_question_terms``, ``company_mentions`` and
    ``count_passage_terms``. They are joined on ticker with one row per text, and question terms are exploded
    only after that shuffle, so each pair's dot product is aggregated within one task before the next shuffle.
    Frequently mentioned companies are spread across tasks to mitigate skew. A mention with a non-null
    ``source`` restricts the search to documents of that type.
    """
    mentions, tiled_passages = tile_hot_keys(mentions, passage_terms, ["ticker"])
    pairs = join_tiles(
        mentions.join(question_terms.hint("merge"), "question_id"),
        tiled_passages,
        ["ticker"],
    )
    if "source" in mentions.columns:
        pairs = pairs.where(coalesce("source", "doc_type") == col("doc_type"))
    postings = _postings(
        pairs, "asked", "question_id", "ticker", *PASSAGE_KEY, "held", "held_squares"
    )
    matches = postings.withColumn("held_count", col("held")[col("term")]).where(
        isnotnull("held_count")
    )
    group_cols = ["ticker"] if per_company else []
    scored = _sum_matches(matches, *group_cols).withColumn("score", F.round("score", 6))
    hits = materialize(
        _top_hits(scored.where(col("score") >= min_score), limit, *group_cols).drop(
            "ticker"
        )
    )
    return lookup_join(
        hits,
        passage_terms.select(*PASSAGE_KEY, "ticker", "doc_type", "section"),
        PASSAGE_KEY,
        "inner",
    )


def retrieve(
    questions: DataFrame, companies: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each question's company mentions and its ``company_hits`` in those companies' latest documents."""
    question_terms, mentions, passage_terms = materialize_all(
        count_question_terms(questions),
        company_mentions(questions, companies),
        count_passage_terms(current_passages(documents)),
    )
    return mentions, company_hits(question_terms, mentions, passage_terms)


def retrieval_report(
    questions: DataFrame, mentions: DataFrame, hits: DataFrame
) -> DataFrame:
    """Report each question's hits with citations. Without hits, it gets one rank-0 row whose ``status`` says why."""
    in_scope = mentions.select("question_id", lit(True).alias("in_scope")).distinct()
    status = (
        when(isnotnull("hit_rank"), "found")
        .when(col("in_scope"), "not_found")
        .otherwise("out_of_scope")
    )
    joined = (
        questions.select("question_id")
        .join(in_scope, "question_id", "left")
        .join(hits, "question_id", "left")
    )
    return joined.select(
        "question_id",
        coalesce("hit_rank", lit(0)).alias("hit_rank"),
        status.alias("status"),
        "doc_id",
        "doc_type",
        "section",
        "chunk_no",
        "score",
    )


def _build_champion_lists(passage_terms: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` passages for each term, ranked by normalized term frequency."""
    weight = (col("held_count") / sqrt("held_squares")).alias("weight")
    weights = _postings(passage_terms, "held", *PASSAGE_KEY).select(
        "term", *PASSAGE_KEY, weight
    )
    return materialize(
        top_per_key(
            weights, ["term"], [desc("weight"), *PASSAGE_KEY], depth, "place"
        ).select("term", *PASSAGE_KEY)
    )


def _hit_schema(passage_terms: DataFrame) -> StructType:
    schema = StructType().add("question_id", "string")
    for name in PASSAGE_KEY:
        schema.add(name, passage_terms.schema[name].dataType)
    return schema.add("score", "double")


def _top_k_indices(
    question: np.ndarray, limit: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each question's first ``limit`` rows, ordered by ``sort_keys``."""
    order = np.lexsort([*reversed(sort_keys), question])
    return order[
        np.arange(len(order)) - np.searchsorted(question[order], question[order])
        < limit
    ]


def _batch_hits(
    questions: pa.Table,
    passages: pa.Table,
    score: Callable[[pa.Table, pa.Table], Iterator[Scored]],
    limit: int,
) -> pa.Table:
    """Apply ``score`` to bounded batches of questions and passages, and return each question's top hits."""
    passages = passages.sort_by(
        [(name, "ascending") for name in PASSAGE_KEY], null_placement="at_start"
    )
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for question_idx, passage_idx, scores in (
        score(questions, passages) if len(passages) else ()
    ):
        top_k = _top_k_indices(question_idx, limit, -scores, passage_idx)
        results.append((question_idx[top_k], passage_idx[top_k], scores[top_k]))
    question_idx, passage_idx, scores = map(np.concatenate, zip(*results))
    key_cols = passages.select(PASSAGE_KEY).take(passage_idx).columns
    hits = pa.table(
        [questions["question_id"].take(question_idx), *key_cols, scores],
        ["question_id", *PASSAGE_KEY, "score"],
    )
    return hits.filter(scores > 0)


def _all_pair_hits(questions: pa.Table, passages: pa.Table, limit: int) -> pa.Table:
    return _batch_hits(questions, passages, partial(best_of_all, limit=limit), limit)


def _exact_hits(sample: DataFrame, passage_terms: DataFrame, limit: int) -> DataFrame:
    """Broadcast a question sample and find its exact top hits in one scan, without shuffling the passages."""
    questions = passage_terms.sparkSession.sparkContext.broadcast(sample.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _all_pair_hits(
                questions.value, pa.table(batch), limit
            ).to_batches()

    return _top_hits(
        passage_terms.mapInArrow(search_partition, _hit_schema(passage_terms)), limit
    )


def _broadcast_popular_passages(
    question_terms: DataFrame, passage_terms: DataFrame, limit: int
) -> Broadcast:
    """Broadcast up to ``FAVOURITES`` passages that are exact hits for a random sample of questions."""
    # Sample independently of the audit, which would otherwise overestimate search quality.
    sample = question_terms.orderBy(xxhash64(lit("favourites"), "question_id")).limit(
        FAVOURITES // limit
    )
    popular = passage_terms.join(
        broadcast(_exact_hits(sample, passage_terms, limit).select(*PASSAGE_KEY)),
        PASSAGE_KEY,
        "semi",
    )
    return passage_terms.sparkSession.sparkContext.broadcast(popular.toArrow())


def _champion_hits(
    question_terms: DataFrame,
    count: int,
    passage_terms: DataFrame,
    shortlists: Shortlists,
    limit: int,
) -> DataFrame:
    """Return the top champion-list hits per tile for each of ``count`` questions.

    Each passage is fetched once per block of questions. Deeper lists are sharded across more tiles, so tile
    size is independent of both corpus size and list depth.
    """
    num_partitions = get_shuffle_partitions(question_terms.sparkSession)
    num_shards = math.ceil(shortlists.depth / TILE_DEPTH)
    num_blocks = count // BLOCK_QUESTIONS + 1
    question_terms = question_terms.withColumn(
        "block", pmod(F.hash("question_id"), lit(num_blocks))
    )
    block_terms = question_terms.select(
        "block", explode(map_keys("asked")).alias("term")
    ).distinct()
    postings = block_terms.join(shortlists.champions, "term").repartition(
        num_partitions, *PASSAGE_KEY
    )
    candidates = postings.groupBy(*PASSAGE_KEY, "block").agg(
        collect_list("term").alias("listed")
    )
    sides = (
        question_terms.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        ),
        candidates.join(passage_terms.hint("merge"), PASSAGE_KEY).withColumn(
            "shard", pmod(F.hash(*PASSAGE_KEY), lit(num_shards))
        ),
    )
    # toDF assigns new column IDs, which Spark needs to cogroup DataFrames that share lineage.
    question_tiles, passage_tiles = (
        side.toDF(*side.columns)
        .repartition(num_partitions, "block", "shard")
        .groupBy("block", "shard")
        for side in sides
    )
    return question_tiles.cogroup(passage_tiles).applyInArrow(
        lambda questions, passages: _batch_hits(
            questions, passages, listed_pairs, limit
        ),
        _hit_schema(passage_terms),
    )


def _shortlisted_hits(
    question_terms: DataFrame,
    count: int,
    passage_terms: DataFrame,
    shortlists: Shortlists,
    limit: int,
) -> DataFrame:
    """Return each question's top hits from its terms' champion lists and the popular passages, if any."""
    hits = _champion_hits(question_terms, count, passage_terms, shortlists, limit)
    popular = shortlists.favourites
    if popular is None:
        return _top_hits(hits, limit)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _all_pair_hits(
                pa.table(batch), popular.value, limit
            ).to_batches()

    hits = hits.union(
        question_terms.mapInArrow(search_partition, _hit_schema(passage_terms))
    )
    return _top_hits(
        hits.repartition(
            get_shuffle_partitions(question_terms.sparkSession), "question_id"
        ).distinct(),
        limit,
    )


def _dedup_passages(chunks: DataFrame, limit: int) -> DataFrame:
    hashed = chunks.withColumn("text_hash", value_hash("chunk_text"))
    first_copies = top_per_key(hashed, ["text_hash"], PASSAGE_KEY, limit, "copy_no")
    return first_copies.repartition(
        get_shuffle_partitions(chunks.sparkSession), "doc_id"
    )


def _expand_duplicate_hits(hits: DataFrame, copies: DataFrame, limit: int) -> DataFrame:
    locations = sort_array(collect_list(struct(*PASSAGE_KEY, "section")))
    duplicates = copies.groupBy("text_hash").agg(locations.alias("places"))
    duplicates = duplicates.select(
        *(col("places")[0][name].alias(name) for name in PASSAGE_KEY), "places"
    )
    return _top_hits(
        lookup_join(hits, duplicates, PASSAGE_KEY, "inner").select(
            "question_id", "score", inline("places")
        ),
        limit,
    )


def _calibrate_shortlists(
    question_terms: DataFrame,
    count: int,
    passage_terms: DataFrame,
    limit: int,
    quality: float,
    depth: int,
) -> Shortlists:
    """Expand the shortlists until they reach ``quality``, estimated on a growing sample of the ``count`` questions."""

    def sum_scores(hits: DataFrame) -> pd.Series:
        return (
            hits.groupBy("question_id")
            .agg(F.sum("score"))
            .toArrow()
            .to_pandas()
            .set_index("question_id")
            .iloc[:, 0]
        )

    def build_audit_sample(sample_size: int) -> tuple[DataFrame, pd.Series]:
        sample = materialize(
            question_terms.orderBy(xxhash64("question_id")).limit(sample_size)
        )
        return sample, sum_scores(_exact_hits(sample, passage_terms, limit))

    sample_size, depth = FIRST_AUDIT, max(depth, limit)
    (audit_sample, exact_scores), shortlists = build_audit_sample(
        sample_size
    ), Shortlists(depth, _build_champion_lists(passage_terms, depth))
    while True:
        approx_scores = sum_scores(
            _shortlisted_hits(
                audit_sample, sample_size, passage_terms, shortlists, limit
            )
        )
        approx_scores = approx_scores.reindex(exact_scores.index, fill_value=0.0)
        score_ratio, lower_bound = attained_share(
            approx_scores.to_numpy(), exact_scores.to_numpy(), count
        )
        log.info(
            "Search depth %d attains %.3f, and at least %.3f, on %d questions",
            depth,
            score_ratio,
            lower_bound,
            len(approx_scores),
        )
        if (
            score_ratio if sample_size >= count else lower_bound
        ) >= quality or depth >= passage_terms.count():
            return shortlists
        # A larger sample is only worth its cost if halving the margin of error would meet the quality target.
        if sample_size < count and (score_ratio + lower_bound) / 2 >= quality:
            sample_size *= AUDIT_GROWTH
            audit_sample, exact_scores = build_audit_sample(sample_size)
        elif shortlists.favourites is None:
            shortlists = replace(
                shortlists,
                favourites=_broadcast_popular_passages(
                    question_terms, passage_terms, limit
                ),
            )
            log.info(
                "Every question also visits %d favourite passages",
                len(shortlists.favourites.value),
            )
        else:
            depth *= DEPTH_STEP
            shortlists = replace(
                shortlists,
                depth=depth,
                champions=_build_champion_lists(passage_terms, depth),
            )


def search_corpus(
    questions: DataFrame,
    chunks: DataFrame,
    limit: int = MAX_HITS,
    quality: float = SEARCH_QUALITY,
    depth: int = INITIAL_DEPTH,
) -> DataFrame:
    """Return each question's approximate top passages from the whole corpus, with exact scores.

    Common terms make every question match most passages, so only each term's champion list is searched
    (Manning, Raghavan and Schütze, 2008, section 7.1.3). List depth is calibrated against an exact search
    on a sample of questions: the lists or the sample grow until a lower confidence bound on the ratio of
    approximate to exact total score reaches ``quality``. At full depth the search is exact.

    In larger corpora, the best passage more often combines several common terms without appearing in any
    of their champion lists. So before the depth is increased, every question is also scored against a
    bounded set of popular passages: the exact hits of an independent sample of questions.

    Questions and passages are deduplicated before the search, so boilerplate cannot fill a list. Ties are
    broken by lowest ID, so only the first ``limit`` copies of a passage can be hits.
    """
    hashed_questions = questions.select(
        "question_id", md5("question").alias("wording"), "question"
    )
    distinct_questions = count_question_terms(
        hashed_questions.select(
            col("wording").alias("question_id"), "question"
        ).distinct()
    )
    question_terms, count = materialize_with_metrics(
        distinct_questions.where(size("asked") > 0), F.count("*")
    )
    copies = materialize(count_passage_terms(_dedup_passages(chunks, limit)))
    passage_terms = copies.where(col("copy_no") == 1).select(
        *PASSAGE_KEY, "held", "held_squares"
    )
    hits = _shortlisted_hits(
        question_terms,
        count,
        passage_terms,
        _calibrate_shortlists(
            question_terms, count, passage_terms, limit, quality, depth
        ),
        limit,
    )
    hits = _expand_duplicate_hits(materialize(hits), copies, limit).withColumnRenamed(
        "question_id", "wording"
    )
    return lookup_join(hashed_questions, hits, ["wording"], "inner").select(
        "question_id", "hit_rank", *PASSAGE_KEY, "section", "score"
    )
