"""Compute connected components of arbitrarily large graphs by iterative contraction.

In each iteration, tasks compute local components over bounded chunks of edges. Each node is then
assigned the lowest-ranked of its local roots, leaving a smaller graph over those roots. Ranks are
rehashed in every iteration, which shrinks the graph by a constant factor in expectation, even for
a single long path (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Components contained in one chunk converge in a single iteration.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_if, size

from milepost.operators.batches import factorize, iter_chunks
from milepost.operators.execution import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from milepost.operators.joins import join_lookup

CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each node with its ``component``, identified by a representative node.

    Args:
        edges: Non-null ``scope``, ``a`` and ``b`` columns. Node ids are numbers or strings and are
            local to a scope. Edges are range-partitioned by scope and endpoints, so most scopes
            stay in one partition. A self-loop adds a node without connecting it.
        chunk_edges: Maximum number of edges that a task holds in memory.

    Returns:
        A DataFrame with ``scope``, ``node`` and ``component`` columns.
    """
    mappings = []
    for seed in itertools.count():
        contracted, n_shared = _contract_graph(edges, seed, chunk_edges)
        mappings.append(contracted.drop("roots"))
        if not n_shared:
            break
        edges = _edges_between_components(contracted)

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged_components = components.toDF("scope", "component", "merged")
        resolved = join_lookup(
            mapping, merged_components, ["scope", "component"], "left"
        )
        components = materialize(
            resolved.selectExpr(
                "scope", "node", "coalesce(merged, component) AS component"
            )
        )
    return components


def _contract_graph(
    edges: DataFrame, seed: int, chunk_edges: int
) -> tuple[DataFrame, int]:
    """Return each node's local roots and component, plus the count of nodes with multiple roots."""
    edges, n_edges = materialize_with_count(edges)
    n_partitions = (
        2 * n_edges // chunk_edges + 1
    )  # Target half a chunk, as range sizes vary.
    edge_columns = ["scope", "a", "b"]
    ranked_edges = (
        edges.repartitionByRange(n_partitions, *edge_columns)
        .sortWithinPartitions(
            *edge_columns
        )  # Keep chunks deterministic across task retries.
        .selectExpr(
            *edge_columns,
            f"xxhash64(a, {seed}) AS a_rank",
            f"xxhash64(b, {seed}) AS b_rank",
        )
    )
    local_roots = ranked_edges.mapInArrow(
        partial(_find_chunk_components, chunk_edges=chunk_edges),
        edges.selectExpr("scope", "a AS node", "a AS root").schema,
    )
    # A node has at most one root per chunk.
    nodes = local_roots.groupBy("node", "scope").agg(collect_set("root").alias("roots"))
    min_root_sql = f"array_min(transform(roots, root -> struct(xxhash64(root, {seed}), root))).root"
    contracted, metrics = materialize_with_metrics(
        nodes.selectExpr("scope", "node", f"{min_root_sql} AS component", "roots"),
        n_shared=count_if(size("roots") > 1),
    )
    return contracted, metrics["n_shared"]


def _edges_between_components(contracted: DataFrame) -> DataFrame:
    root_edges = contracted.selectExpr(
        "scope", "component AS a", "explode(roots) AS node"
    ).distinct()
    return (
        root_edges.join(contracted, ["scope", "node"])
        .filter("a != component")
        .selectExpr("scope", "least(a, component) AS a", "greatest(a, component) AS b")
        .distinct()
    )


def _find_chunk_components(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    for edges in iter_chunks(batches, chunk_edges):
        endpoints = pa.concat_tables(
            pa.table(
                {
                    "scope": edges["scope"],
                    "node": edges[side],
                    "rank": edges[f"{side}_rank"],
                }
            )
            for side in ("a", "b")
        )
        scope_codes, _ = factorize(endpoints["scope"])
        node_codes, n_node_codes = factorize(endpoints["node"])
        _, first_indices, inverse_indices = np.unique(
            scope_codes * n_node_codes + node_codes,
            return_index=True,
            return_inverse=True,
        )
        rank_order = np.argsort(
            endpoints["rank"].to_numpy()[first_indices], kind="stable"
        )
        nodes = endpoints.take(first_indices[rank_order])
        src, dst = np.split(np.argsort(rank_order)[inverse_indices], 2)
        roots = nodes["node"].take(find_min_reachable_nodes(src, dst, nodes.num_rows))
        yield from nodes.drop_columns("rank").append_column("root", roots).to_batches()


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node id in each node's connected component. Node ids are zero-based."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
