"""Connected components by iterative graph contraction.

Each iteration finds the local components of every partition and labels each with one of its nodes.
A node that receives several labels links them, and those links form the smaller graph for the next
iteration. Labels are chosen by a hash that is reseeded every iteration, so a constant fraction of
the nodes is expected to be eliminated even in a path graph. The number of iterations is therefore
logarithmic in the size of the graph rather than proportional to its diameter.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from rentlens.operators.joins import lookup_join
from rentlens.workspace import materialize, materialize_counted, stored_result

EDGES_PER_TASK = 1_000_000


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) connecting nodes with equal `keys`: a star per key, not a clique."""
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_highest")
    )
    shared_key_hubs = materialize(hubs.where("b < _highest").drop("_highest"))
    return lookup_join(df, shared_key_hubs, keys).select(col(node_col).alias("a"), "b")


@stored_result
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` that has a neighbour in the bigint edges (`a`, `b`).

    A component's id is its smallest node id. No task gets more than about twice `edges_per_task`
    edges, and iteration stops once the remaining graph fits in a single task.
    """
    label_mappings = []
    for seed in count():
        edges, num_edges = materialize_counted(
            edges.select("a", "b").where("a != b").distinct()
        )
        if num_edges <= edges_per_task:
            break
        # Range partitioning co-locates a node's edges but can still split a high-degree node.
        symmetric_edges = edges.unionByName(edges.toDF("b", "a"))
        partitioned = symmetric_edges.repartitionByRange(
            math.ceil(num_edges / edges_per_task), "a", "b"
        )
        # A node gets at most one label per task, which bounds the size of the collected set.
        labels_by_node = _label_local_components(
            partitioned, f"xxhash64({seed}, {{}})"
        ).groupBy("node")
        labels = materialize(
            labels_by_node.agg(collect_set("component").alias("names"))
        )
        label_mappings.append(
            labels.select("node", array_min("names").alias("component"))
        )
        edges = labels.select(
            explode("names").alias("a"), array_min("names").alias("b")
        )
    final_labels = _label_local_components(edges.coalesce(1), "{}")
    return (
        _compose_label_mappings(label_mappings, materialize(final_labels))
        if label_mappings
        else final_labels
    )


def compute_component_labels(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest node index reachable from each node, given 2 x n edge `endpoints`."""
    root = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return root


def _label_local_components(edges: DataFrame, rank_template: str) -> DataFrame:
    """Label each partition-local component with the node that minimizes the SQL `rank_template`."""
    rank_exprs = [
        f"{rank_template.format(endpoint)} AS {endpoint}_lot" for endpoint in ("a", "b")
    ]
    return edges.selectExpr("a", "b", *rank_exprs).mapInArrow(
        _label_nodes, "node long, component long"
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_batches = list(batches)
    if not all_batches:
        return
    a, b, a_rank, b_rank = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
    )
    nodes, first_indices, endpoints = np.unique(np.concatenate([a, b]), True, True)
    rank_order = np.argsort(
        np.concatenate([a_rank, b_rank])[first_indices], kind="stable"
    )
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[compute_component_labels(len(nodes), endpoints)],
        }
    )


def _compose_label_mappings(
    label_mappings: list[DataFrame], final_labels: DataFrame
) -> DataFrame:
    """Resolve each node's component by composing the mappings in reverse, smallest table first."""
    for mapping in reversed(label_mappings):
        joined = lookup_join(
            mapping, final_labels.toDF("component", "_final"), "component", "left"
        )
        component = coalesce("_final", "component").alias("component")
        final_labels = materialize(joined.select("node", component))
    min_nodes = materialize(
        final_labels.groupBy("component").agg(F.min("node").alias("_smallest"))
    )
    return lookup_join(final_labels, min_nodes, "component").selectExpr(
        "node", "_smallest AS component"
    )
