"""Exact maximum inner product search (MIPS).

A cover tree built from a bounded sample (the guide tree) is the top-level index for both queries and data
vectors. Its leaves define regions, which are partitioned into blocks, each with its own cover tree. Covering
radii are used first to prune block pairs, and then to prune node pairs within the remaining block pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from finloom.llm.cover_tree import LEAF_POINTS, CoverTree, DualTreeSearch
from finloom.llm.frames import collect_sample, stage
from finloom.llm.ragged import concat_ranges
from finloom.llm.tasks import batch_builder
from finloom.operators.ordering import top_per_key
from finloom.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    get_task_slots,
)

BLOCK_ROWS = 8192
# Sampling fraction and maximum sample size for the guide tree.
GUIDE_SHARE, GUIDE_ROWS = 1 / 16, 65_536
# Each leaf of the guide tree holds at most 1 / MIN_REGIONS of the sampled points.
MIN_REGIONS = 128
# Below this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_NORM = 2.0**62
REGION_VECTORS_SCHEMA = (
    "vec_id bigint, vector array<bigint>, region int, distance double, length double"
)
TILES_SCHEMA = (
    "query_block int, data_block int, query_tree binary, kth binary, data_tree binary"
)
MATCHES_SCHEMA = (
    "query_block int, query_row bigint, query_id bigint, vec_id bigint, score bigint"
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if the result is non-finite or overflows int64."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return when(F.abs(value) < 2.0**63, floor(value))

    return transform(vector, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the valid rows and return them with their count and maximum vector dimension."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    df = df.where(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    return materialize_with_metrics(df, count("*"), zeroifnull(F.max(size("vector"))))


def _to_point_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    points = np.zeros((len(vectors), dim), np.int64)
    points[np.arange(dim) < np.asarray(vectors.value_lengths())[:, None]] = (
        vectors.flatten()
    )
    return points


def _build_tree(table: pa.Table, dim: int, leaf_points: int = LEAF_POINTS) -> CoverTree:
    return CoverTree.build(
        table["vec_id"].to_numpy(),
        _to_point_matrix(table["vector"].combine_chunks(), dim),
        leaf_points,
    )


@dataclass(frozen=True)
class Regions:
    """Vectors assigned to their nearest leaf (region) of the guide tree.

    ``summary`` has one row per non-empty region, in tree order, with its row count (``rows``), cumulative
    row offset (``before``), covering radius (``radius``) and maximum vector norm (``longest``).
    """

    located: DataFrame
    summary: pd.DataFrame
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, guide_tree: CoverTree) -> "Regions":
        build_batch = batch_builder(REGION_VECTORS_SCHEMA)
        dim = guide_tree.points.shape[1]

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _to_point_matrix(batch["vector"], dim).astype(np.float64)
                yield build_batch(
                    *batch.columns,
                    *guide_tree.nearest_leaves(points),
                    np.linalg.norm(points, axis=1),
                )

        salt = xxhash64(monotonically_increasing_id())
        assigned = stage(
            vectors.mapInArrow(assign_regions, REGION_VECTORS_SCHEMA).withColumn(
                "lot", salt
            ),
            "vectors",
        )
        summary = assigned.groupBy("region").agg(
            count("*").alias("rows"),
            F.max("distance").alias("radius"),
            F.max("length").alias("longest"),
        )
        summary = (
            summary.toArrow()
            .to_pandas()
            .sort_values("region", key=guide_tree.start.take)
        )
        return cls(
            assigned,
            summary.assign(before=summary["rows"].cumsum() - summary["rows"]),
            dim,
        )

    def map_trees(
        self, block_rows: int, schema: str, func: Callable[[CoverTree], list]
    ) -> DataFrame:
        """Apply ``func`` to each block's cover tree, returning one row per block with its id and the results.

        Regions are concatenated and split every ``block_rows`` rows. A row's position within its region comes
        from a salt, so skewed regions and heavily duplicated vectors are spread evenly across blocks.
        """
        spark = self.located.sparkSession
        build_batch = batch_builder(schema)
        dim = self.width

        def process_block(key: tuple, block: pa.Table) -> pa.Table:
            return pa.table(
                build_batch(
                    [key[0].as_py()],
                    *([value] for value in func(_build_tree(block, dim))),
                )
            )

        region_offsets = broadcast(
            spark.createDataFrame(pa.table(self.summary)).select(
                "region", "rows", "before"
            )
        )
        block_id = expr(f"int((before + pmod(lot, rows)) div {block_rows})").alias(
            "block"
        )
        block_vectors = self.located.join(region_offsets, "region").select(
            "vec_id", "vector", block_id
        )
        n_partitions = max(
            math.ceil(self.summary["rows"].sum() / block_rows),
            get_shuffle_partitions(spark),
        )
        return (
            block_vectors.repartitionById(n_partitions, "block")
            .groupBy("block")
            .applyInArrow(process_block, schema)
        )


def block_pairs(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    guide_rows: int = GUIDE_ROWS,
) -> DataFrame:
    """Return the candidate block pairs that remain after pruning.

    Each row follows ``TILES_SCHEMA``: a query tree, its queries' current kth-best scores, and a data tree.
    The guide tree is sampled from the data, so a query's kth-best score against it is a lower bound on the
    final one. A region is pruned for a group of queries if the upper bound from its covering radius is
    below the group's lowest kth-best score.
    """
    spark = vectors.sparkSession
    (queries, n_queries, query_dim), (vectors, n_vectors, data_dim) = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(vectors),
    )
    if not n_queries or not n_vectors:
        return spark.createDataFrame([], TILES_SCHEMA)
    fraction = min(
        1.0, max(LEAF_POINTS, min(GUIDE_SHARE * n_vectors, guide_rows)) / n_vectors
    )
    sample = collect_sample(vectors.sample(fraction=fraction, seed=0), guide_rows)
    guide_tree = _build_tree(
        sample, max(query_dim, data_dim, 1), math.ceil(len(sample) / MIN_REGIONS)
    )
    # Reduce the block size for small inputs so that every core gets a block.
    data_regions = Regions.of(vectors, guide_tree)
    data_block_rows = min(block_rows, math.ceil(n_vectors / get_task_slots(spark)))
    region_ids, row_counts, radii, max_norms, row_offsets = (
        data_regions.summary[name].to_numpy() for name in data_regions.summary
    )
    bounding_tree = guide_tree.widened(region_ids, radii, max_norms)
    first_blocks = row_offsets // data_block_rows
    block_counts = (row_offsets + row_counts - 1) // data_block_rows - first_blocks + 1

    def find_candidate_blocks(query_tree: CoverTree) -> list:
        search = DualTreeSearch(query_tree, bounding_tree, k)
        search.run()
        candidates = search.may_matter(region_ids)
        return [
            query_tree.to_bytes(),
            search.kth.tobytes(),
            np.unique(
                concat_ranges(first_blocks[candidates], block_counts[candidates])
            ),
        ]

    schema = "query_block int, query_tree binary, kth binary, partners array<int>"
    # Materialize so that each query has the same position in its tree across all block pairs.
    query_trees = materialize(
        Regions.of(queries, guide_tree).map_trees(
            block_rows, schema, find_candidate_blocks
        )
    )
    query_tiles = query_trees.withColumn("data_block", explode("partners")).drop(
        "partners"
    )
    data_trees = data_regions.map_trees(
        data_block_rows,
        "data_block int, data_tree binary",
        lambda tree: [tree.to_bytes()],
    )
    join_keys = ["query_block", "data_block"]
    n_partitions = max(
        math.ceil(max(n_queries, n_vectors) / block_rows), get_shuffle_partitions(spark)
    )
    data_tiles = data_trees.join(
        query_tiles.select(*join_keys).hint("shuffle_hash"), "data_block"
    )
    return query_tiles.repartition(n_partitions, *join_keys).join(
        data_tiles.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    guide_rows: int = GUIDE_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Each is partitioned into blocks of about
    ``block_rows`` nearby vectors, and every block is indexed once. Tasks run a dual-tree search, pruning
    node pairs whose covering radii show they cannot reach the lowest kth-best score of their queries. The
    sample of at most ``guide_rows`` vectors affects only performance, never the result.

    Ties go to the smaller ``vec_id``, and rows with the query's own id are excluded. Duplicate rows count
    separately. Shorter vectors are zero-padded. Rows with a null id, a null component, or a norm of 2**31
    or more are dropped.
    """
    if min(k, block_rows, guide_rows) < 1:
        raise ValueError("k, block_rows and guide_rows must be at least 1")
    build_batch = batch_builder(MATCHES_SCHEMA)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in chain.from_iterable(batch.to_struct_array() for batch in batches):
            query_tree, data_tree = (
                CoverTree.from_bytes(tile[name].as_py())
                for name in ("query_tree", "data_tree")
            )
            query_rows, vec_ids, scores = (
                DualTreeSearch(
                    query_tree,
                    data_tree,
                    k,
                    np.frombuffer(tile["kth"].as_py(), np.int64),
                )
                .run()
                .T
            )
            yield build_batch(
                np.full(len(query_rows), tile["query_block"].as_py()),
                query_rows,
                query_tree.ids[query_rows],
                vec_ids,
                scores,
            )

    matches = block_pairs(queries, vectors, k, block_rows, guide_rows).mapInArrow(
        search_tiles, MATCHES_SCHEMA
    )
    top_matches = top_per_key(
        matches, ["query_block", "query_row"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")
