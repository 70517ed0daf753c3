"""Connected components for graphs of any size, using partition-local graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from curbflow.llm.words import mix64
from curbflow.llm.workspace import Store

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Map each `node` in the undirected (`source`, `target`) edges to its component's representative node, `root`.

    Each task contracts a bounded partition of the edges. Nodes shared by several partitions connect their local roots,
    forming a smaller graph to solve recursively. Roots are rerandomized at each depth, so even a chain shrinks geometrically.
    """
    num_partitions = -(-edges.count() // edges_per_task)
    contract = partial(_find_local_roots, seed=depth)
    if num_partitions <= 1:
        return store(edges.coalesce(1).mapInArrow(contract, "node long, root long"))
    local_roots = edges.repartitionByRange(
        num_partitions, "target", "source"
    ).mapInArrow(contract, "node long, root long")
    node_roots = store(
        local_roots.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
    )
    root_edges = node_roots.select(
        explode("roots").alias("source"), col("root").alias("target")
    ).filter("source != target")
    root_mapping = connected_components(
        store(root_edges.distinct()), store, edges_per_task, depth + 1
    )
    return store(followed(node_roots.drop("roots"), root_mapping))


def followed(df: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Remap each row's `root` by looking it up as a `node` in `root_mapping`. Unmatched roots are unchanged."""
    root_lookup = root_mapping.select(
        col("node").alias("root"), col("root").alias("new_root")
    )
    return (
        df.join(root_lookup, "root", "left")
        .withColumn("root", coalesce("new_root", "root"))
        .select(df.columns)
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["source"], batch["target"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, dense_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    edges = dense_ids.reshape(-1, 2)
    parent = np.arange(len(first_indices))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    yield pa.record_batch(
        {"node": endpoints[first_indices], "root": endpoints[first_indices][parent]}
    )
