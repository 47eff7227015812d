"""Connected components of the near-duplicate graph.

Edges are rewritten until each component is a star centered on its smallest node. Each iteration
redirects every edge to its target's smallest neighbor, then contracts edges within each partition:
the large-star and small-star steps of Kiveris et al. (2014). Neither step adds edges. A star's
center is only ever the streamed key of a join, so no task has to buffer a whole component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import rebatch_by_group
from layover.llm.tables import checkpoint_to_storage

LINK_SCHEMA = "node long, target long"
LINKS_PER_BATCH = 500_000


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract edges into stars with at most one outgoing edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    targets = nodes[
        label_components(len(nodes), endpoints[: len(left)], endpoints[len(left) :])
    ]
    is_leaf = nodes != targets
    return pa.record_batch({"node": nodes[is_leaf], "target": targets[is_leaf]})


def _contract_links(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["node"], LINKS_PER_BATCH):
            yield contract_to_stars(
                batch["node"].to_numpy(), batch["target"].to_numpy()
            )

    return checkpoint_to_storage(
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, LINK_SCHEMA)
    )


def _propagate_targets(edges: DataFrame) -> DataFrame:
    min_targets = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("target").alias("beyond")
    )
    joined = edges.join(min_targets, F.col("target") == F.col("via"), "left")
    return joined.select("node", F.coalesce("beyond", "target").alias("target"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either just one outgoing edge or only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "target")).alias("side", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.count_if(F.col("side") == 0) + F.max("side")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).count() == 0


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``node``. ``edges`` point from a ``node`` to a smaller ``target`` and
    should already have been reduced by ``contract_to_stars`` in the tasks that produced them.
    """
    edges = _contract_links(edges)
    while not _is_star_forest(edges):
        edges = _contract_links(_propagate_targets(edges))
    nodes_with_root = nodes.join(edges, "node", "left").withColumn(
        "target", F.coalesce("target", "node")
    )
    component_ids = nodes_with_root.groupBy("target").agg(
        F.min("first_id").alias("component_id")
    )
    # Spark's skew join optimization only applies if there is no aggregate between the shuffle and the join.
    return checkpoint_to_storage(
        nodes_with_root.join(checkpoint_to_storage(component_ids), "target").drop(
            "target"
        )
    )
