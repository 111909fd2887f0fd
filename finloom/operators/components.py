"""Connected components of an undirected graph."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from finloom.operators.joins import lookup_join
from finloom.session import materialize, materialize_with_metrics

EDGES_PER_TASK = 500_000


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_new_name"), [column])
    return joined.withColumn(column, coalesce("_new_name", column)).select(*df.columns)


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, using vectorized union-find with path compression."""
    parent = np.arange(n_nodes)
    while not np.array_equal(parent[left], parent[right]):
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the smallest hash that is reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays(edges.columns[:2]).dictionary_encode()
    endpoints = np.asarray(nodes.indices)
    hashes = np.empty(len(nodes.dictionary), np.int64)
    hashes[endpoints] = np.concatenate(edges.columns[2:])
    hash_order = np.argsort(hashes)
    ranks = np.argsort(hash_order)
    roots = hash_order[
        _find_roots(len(hashes), *ranks[endpoints].reshape(2, -1))[ranks]
    ]
    yield pa.record_batch(
        {
            "node": nodes.dictionary,
            "component": nodes.dictionary.take(roots),
            "lot": hashes[roots],
        }
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by ``edges`` (two columns).

    Uses randomized contraction (after Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes,
    merges every node into the one with the smallest hash reachable within a single partition, and keeps the
    edges between the merged nodes. The graph never grows and is fully contracted in a logarithmic number of
    iterations, regardless of its diameter or node degrees. Each component is labelled with one of its nodes.
    """
    edges, mappings = edges.toDF("node", "neighbor"), []
    node_type = edges.schema["node"].dataType.simpleString()
    for iteration in count():
        edges, n_edges = materialize_with_metrics(
            edges.where(col("node") != col("neighbor")), F.count("*")
        )
        n_partitions = max(1, math.ceil(n_edges / edges_per_task))
        hash_columns = (
            xxhash64(lit(iteration), endpoint).alias(f"{endpoint}_lot")
            for endpoint in edges.columns
        )
        hashed_edges = edges.repartition(n_partitions).select("*", *hash_columns)
        local_labels = hashed_edges.mapInArrow(
            _find_local_components,
            f"node {node_type}, component {node_type}, lot bigint",
        )
        if n_partitions == 1:
            break
        mappings.append(
            materialize(
                local_labels.groupBy("node").agg(
                    min_by("component", "lot").alias("component")
                )
            )
        )
        edges = relabel(
            relabel(edges, "node", mappings[-1]), "neighbor", mappings[-1]
        ).distinct()

    # Later iterations have fewer nodes, so propagate labels from the last iteration back to the first.
    components = materialize(local_labels.drop("lot"))
    for mapping in reversed(mappings):
        components = materialize(relabel(mapping, "component", components))
    return components
