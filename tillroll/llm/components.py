"""Connected components of a graph that is too large for a single task.

Nodes are hash-partitioned; the ``home`` columns hold partition ids. Two steps alternate, each a union-find over the
edges of one partition: the first merges the parents of the partition's nodes, and the second reassigns their children
to the grandparents (path compression). Neither increases the edge count. Within a component, nodes point to the
smallest node in their partition, and only that node points to the root. This limits skew: a parent receives one edge
per partition, and even a component with a third of all nodes stays spread across all partitions (Kiveris et al., 2014;
Park et al., 2016).
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillroll.session import shuffle_partitions
from tillroll.workspace import materialize

EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_PARTITION = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``links`` holds undirected edges as ``node`` and ``parent``; self-loops and nulls are ignored. Tasks that produce
    edges should first reduce them with ``build_spanning_forest``, so that each task emits at most one edge from a
    node to a smaller node.
    """
    links = materialize(
        links.filter(col("node") != col("parent")).select(
            greatest("node", "parent").alias("node"),
            least("node", "parent").alias("parent"),
        )
    )
    n_pending = links.count()
    n_partitions = max(
        shuffle_partitions(links.sparkSession),
        math.ceil(n_pending / _EDGES_PER_PARTITION),
    )

    def apply_per_partition(
        df: DataFrame,
        func: Callable,
        schema: str,
        copy_to_parent: Column | bool = False,
    ) -> DataFrame:
        partition_cols = {
            f"{endpoint}_home": pmod(xxhash64(endpoint), lit(n_partitions))
            for endpoint in ("node", "parent")
        }
        second_partition = when(lit(copy_to_parent), col("parent_home")).otherwise(
            col("node_home")
        )
        partition = explode(array_distinct(array("node_home", second_partition)))
        return (
            df.withColumns(partition_cols)
            .withColumn("home", partition)
            .groupBy("home")
            .applyInArrow(func, schema)
        )

    while n_pending:
        merged_df = apply_per_partition(
            links, _merge_parents, f"{EDGE_SCHEMA}, from_home boolean"
        )
        links = materialize(
            apply_per_partition(
                merged_df,
                _compress_paths,
                f"{EDGE_SCHEMA}, open boolean",
                col("from_home"),
            )
        )
        n_pending = links.filter("open").count()
        links = links.filter(~col("open")).drop("open")
    return apply_per_partition(links, _label_components, "node long, component long")


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union pairs of indices into ``roots``, which maps each index to the smallest index in its component."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list, and the smallest node reachable from each."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    return (
        nodes,
        nodes[
            union_roots(
                np.arange(len(nodes)), inverse[: len(left)], inverse[len(left) :]
            )
        ],
    )


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce an edge list to at most one edge per node, preserving connectivity."""
    nodes, roots = find_local_components(left, right)
    return pa.table({"node": nodes, "parent": roots}).filter(nodes != roots)


def _contract_edges(
    node: np.ndarray,
    parent: np.ndarray,
    node_partition: np.ndarray,
    parent_partition: np.ndarray,
) -> pa.Table:
    """Point each node to the smallest connected node in its partition, and that local root to the component root."""
    nodes, roots = find_local_components(node, parent)
    partitions = np.empty_like(nodes)
    partitions[np.searchsorted(nodes, node)] = node_partition
    partitions[np.searchsorted(nodes, parent)] = parent_partition
    group_keys = (
        np.searchsorted(nodes, roots) * (partitions.max(initial=0) + 1) + partitions
    )
    _, first_idx, inverse = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    local_roots = nodes[first_idx[inverse]]
    return pa.table(
        {"node": nodes, "parent": np.where(local_roots == nodes, roots, local_roots)}
    ).filter(nodes != roots)


def _edge_arrays(links: pa.Table) -> list[np.ndarray]:
    return [
        links[name].to_numpy()
        for name in ("node", "parent", "node_home", "parent_home")
    ]


def _merge_parents(links: pa.Table) -> pa.Table:
    """Contract the edges of a partition's nodes, setting ``from_home`` to false on edges between former parents.

    Several partitions may emit the same parent-to-parent edge, so these are sent only to the child's partition, which
    merges them in turn.
    """
    merged = _contract_edges(*_edge_arrays(links))
    return merged.append_column(
        "from_home",
        pa.array(np.isin(merged["node"].to_numpy(), links["node"].to_numpy())),
    )


def _compress_paths(links: pa.Table) -> pa.Table:
    """Point children from other partitions to their smallest locally known ancestor, and check for convergence.

    A partition has converged when no other partition has added edges for its nodes, and none of its nodes has both a
    parent and a child elsewhere. Once all have converged, each can resolve its nodes' roots locally. A partition that
    has not converged emits a sentinel row with ``open`` set to true.
    """
    node, parent, node_partition, parent_partition = _edge_arrays(links)
    partition = links["home"][0].as_py()
    from_own_partition = links["from_home"].to_numpy()
    is_local = node_partition == partition
    owned = (parent_partition == partition) | ~from_own_partition
    nodes, roots = find_local_components(
        np.append(node[is_local], parent), np.append(parent[is_local], parent)
    )
    new_parent = np.where(is_local, parent, roots[np.searchsorted(nodes, parent)])
    partitions = np.full(len(nodes), partition)
    partitions[np.searchsorted(nodes, parent)] = parent_partition
    new_parent_partition = partitions[np.searchsorted(nodes, new_parent)]
    contracted = _contract_edges(
        node[owned],
        new_parent[owned],
        node_partition[owned],
        new_parent_partition[owned],
    )
    contracted = contracted.append_column("open", pa.repeat(False, len(contracted)))
    if from_own_partition.all() and (new_parent == parent).all():
        return contracted
    return pa.concat_tables(
        [contracted, pa.table({"node": [0], "parent": [0], "open": [True]})]
    )


def _label_components(links: pa.Table) -> pa.Table:
    return build_spanning_forest(*_edge_arrays(links)[:2]).rename_columns(
        ["node", "component"]
    )
