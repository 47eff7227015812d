"""Strongly connected components of a directed graph, using forward-backward label propagation.

Each node gets a pseudorandom ID and two labels: the minimum ID that can reach it and the minimum ID
it can reach. If the labels are equal, the node belongs to the component of the node with that ID.
An edge whose endpoints have different labels cannot be inside a component, so it is removed, and the
remaining subgraphs are searched again in parallel (Fleischer, Hendrickson and Pinar, 2000).

As a preprocessing step, the most connected nodes (hubs) get the smallest labels, and only those are
propagated for a few iterations. Nodes labeled with the same hub in both directions are contracted
into one. This preserves the components and removes most of a well-connected graph from the full search.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.graph import make_edge_joiner
from layover.operators.relational import top_n
from layover.workspace import materialize

DIRECTIONS = ("upstream", "downstream")
HUBS, HUB_ROUNDS = 16, 12


def _bidirectional_edges(
    df: DataFrame, forward_cols: tuple[str, str], backward_cols: tuple[str, str]
) -> DataFrame:
    """Emit a forward and a backward edge per row from the given (source, destination) columns."""
    stacked = F.stack(
        F.lit(2), F.lit(True), *forward_cols, F.lit(False), *backward_cols
    )
    return df.select(stacked.alias("forward", "from_node", "to_node"))


def _build_label_messages(steps: DataFrame) -> DataFrame:
    """Send the source's ``upstream`` label along forward edges and ``downstream`` along backward edges."""
    is_forward = F.col("forward")
    return steps.select(
        F.col("to_node").alias("id"),
        F.when(is_forward, F.col("upstream")).alias("offered_upstream"),
        F.when(~is_forward, F.col("downstream")).alias("offered_downstream"),
    ).dropna("all", subset=[f"offered_{direction}" for direction in DIRECTIONS])


def _update_min_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
    """Update each label to the minimum of its current and incoming values, and flag changes."""
    combined = labels.unionByName(messages, allowMissingColumns=True)
    min_labels = combined.groupBy("id").agg(
        *[F.min(name).alias(name) for name in combined.columns if name != "id"]
    )
    updated = {
        direction: F.least(direction, f"offered_{direction}")
        for direction in DIRECTIONS
    }
    return min_labels.select(
        "id",
        *[label.alias(direction) for direction, label in updated.items()],
        *[
            (~label.eqNullSafe(F.col(direction))).alias(f"new_{direction}")
            for direction, label in updated.items()
        ],
    )


def _propagate_min_labels(
    links: DataFrame, seeds: DataFrame, max_iterations: int | None = None
) -> DataFrame:
    """Find the minimum seed ``label`` ``upstream`` and ``downstream`` of each ``id``, including its own.

    If ``max_iterations`` is set, only seeds within that many hops count. Each label is sent along
    the edges once, in the iteration after it changes.
    """
    join_edges = make_edge_joiner(
        _bidirectional_edges(links, ("tail", "head"), ("head", "tail")), "merge"
    )
    labels = frontier = seeds.select(
        "id", *[F.col("label").alias(direction) for direction in DIRECTIONS]
    )
    for iteration in itertools.islice(itertools.count(), max_iterations):
        messages = _build_label_messages(
            join_edges(frontier.withColumnRenamed("id", "from_node"))
        )
        if iteration and max_iterations is None:
            # Pointer jumping: also read from the node a label points to, so long paths converge quickly.
            shortcuts = _bidirectional_edges(
                labels, ("upstream", "id"), ("downstream", "id")
            )
            source_labels = labels.withColumnRenamed("id", "from_node")
            messages = messages.union(
                _build_label_messages(
                    shortcuts.join(source_labels.hint("merge"), "from_node")
                )
            )
        updated = materialize(_update_min_labels(labels, messages))
        labels = updated.select("id", *DIRECTIONS)
        frontier = updated.filter("new_upstream OR new_downstream").select(
            "id",
            *[
                F.when(F.col(f"new_{direction}"), F.col(direction)).alias(direction)
                for direction in DIRECTIONS
            ],
        )
        if frontier.isEmpty():
            break
    return labels


def _compute_node_traffic(links: DataFrame) -> DataFrame:
    """Compute ``traffic`` (in-degree times out-degree) for each node ``id`` that has an edge."""
    endpoints = links.select(
        F.posexplode(F.array("tail", "head")).alias("enters", "id")
    )
    return endpoints.groupBy("id").agg(
        (F.sum("enters") * F.sum(1 - F.col("enters"))).alias("traffic")
    )


def _find_hub_components(links: DataFrame, min_id: int) -> DataFrame:
    """Return the ``id`` of nodes strongly connected to a hub within ``HUB_ROUNDS`` hops each way,
    with a ``hub`` label smaller than every node ID."""
    top_nodes = top_n(_compute_node_traffic(links), [F.desc("traffic"), "id"], HUBS)
    hubs = materialize(
        top_nodes.withColumn("label", F.col("place").cast("long") + (min_id - HUBS - 1))
    )
    labels = _propagate_min_labels(links, hubs, HUB_ROUNDS)
    return labels.filter(F.col("upstream") == F.col("downstream")).select(
        "id", F.col("upstream").alias("hub")
    )


def _contract_to_hubs(df: DataFrame, column: str, hub_mapping: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their hub labels, leaving unmapped IDs unchanged."""
    joined = df.join(
        hub_mapping.withColumnRenamed("id", column).hint("merge"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("hub", column)).drop("hub")


def _trimmed(links: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    links = materialize(links)
    with_inbound = links.select(F.col("head").alias("tail"))
    with_outbound = links.select(F.col("tail").alias("head"))
    return materialize(
        links.join(with_inbound.distinct(), "tail", "left_semi").join(
            with_outbound.distinct(), "head", "left_semi"
        )
    )


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the size (``group_size``) and smallest member (``group_name``) of its
    strongly connected component. Edges are directed from ``from_node`` to ``to_node``.
    """
    # xxhash64 is a bijection on longs, so the IDs are pseudorandom and still unique.
    node_ids = materialize(
        nodes.select("node", F.xxhash64(F.monotonically_increasing_id()).alias("id"))
    )
    links = edges.filter(F.col("from_node") != F.col("to_node"))
    links = links.join(node_ids.toDF("from_node", "tail").hint("merge"), "from_node")
    links = materialize(
        links.join(node_ids.toDF("to_node", "head").hint("merge"), "to_node").select(
            "tail", "head"
        )
    )
    hub_mapping = _find_hub_components(links, node_ids.agg(F.min("id")).first()[0] or 0)
    links = _contract_to_hubs(
        _contract_to_hubs(links, "tail", hub_mapping), "head", hub_mapping
    )
    links = links.filter(F.col("tail") != F.col("head")).distinct()
    members = node_ids.select("id", F.col("id").alias("group")).limit(0)
    while not (links := _trimmed(links.select("tail", "head"))).isEmpty():
        labels = _propagate_min_labels(
            links, _compute_node_traffic(links).withColumn("label", F.col("id"))
        )
        is_resolved = F.col("upstream") == F.col("downstream")
        members = members.union(labels.filter(is_resolved).select("id", "upstream"))
        tail_labels, head_labels = (
            labels.filter(~is_resolved).withColumnRenamed("id", end)
            for end in ("tail", "head")
        )
        links = links.join(tail_labels, "tail").join(
            head_labels, ["head", "upstream", "downstream"]
        )
    assignments = materialize(
        _contract_to_hubs(node_ids, "id", hub_mapping)
        .join(members, "id", "left")
        .select("node", F.coalesce("group", "id").alias("group"))
    )
    components = assignments.groupBy("group").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return assignments.join(materialize(components), "group").drop("group")
