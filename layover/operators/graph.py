"""Searches in a directed graph, given as distinct edges with ``from_node`` and ``to_node``."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from layover.operators.relational import digest
from layover.sources.bucketed import read_bucketed, write_bucketed
from layover.sources.versions import VersionStore
from layover.workspace import scratch_path, shuffle_partitions, materialize

# Maximum number of edges that are cheap to shuffle or broadcast at every search level.
MOST_MOVABLE_EDGES = 1 << 20
# The same threshold for visited nodes.
MOST_MOVABLE_NODES = 1 << 20
# A frontier is small if it holds at most this fraction of the visited nodes.
SMALL_FRONTIER_RATIO = 1 / 16
# A node with more outgoing edges than this has them salted into groups (bands) of about this size.
BAND_EDGES = 1 << 16
# Number of hops the all-pairs search advances between materializations of its state.
HOPS_PER_PASS = 6


def make_edge_joiner(
    edges: DataFrame, join_hint: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to the materialized edges on ``from_node``.

    Large graphs are bucketed so that the join shuffles only the input DataFrame. To avoid skew, a
    hub's edges are salted across buckets and matching input rows are replicated for each salt.
    ``join_hint`` applies only to the bucketed join.
    """
    spark = edges.sparkSession
    if edges.count() <= MOST_MOVABLE_EDGES:
        return lambda df: df.join(edges, "from_node")
    salt_counts = edges.groupBy("from_node").agg(
        F.ceil(F.count("*") / BAND_EDGES).alias("bands")
    )
    hubs = materialize(salt_counts.filter(F.col("bands") > 1))
    num_salts = F.coalesce("bands", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hubs, "from_node", "left").select(
            *df.columns, salt.alias("band")
        )

    join_keys = ["from_node", "band"]
    path = scratch_path(spark, "edges")
    edge_salt = F.pmod(F.xxhash64("to_node"), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    write_bucketed(
        with_salt(edges, edge_salt), path, join_keys, shuffle_partitions(spark)
    )
    bucketed = read_bucketed(spark, path)
    bucketed = bucketed.hint(join_hint) if join_hint else bucketed
    return lambda df: with_salt(df, F.explode(all_salts)).join(bucketed, join_keys)


def _filter_unvisited(
    reached: DataFrame, visited: DataFrame, is_small_frontier: bool
) -> DataFrame:
    """Return the reached nodes that have not been visited yet.

    Spark cannot broadcast the left side of an anti join, so the small final levels of a large
    search would each shuffle all visited nodes. For a small frontier, a semi join prunes the
    visited nodes first.
    """
    if is_small_frontier:
        reached = materialize(reached)
        visited = visited.join(reached, "node", "left_semi")
    return reached.join(visited, "node", "left_anti")


def breadth_first_search(
    edges: DataFrame,
    sources: DataFrame,
    state_path: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` from any source and a shortest ``path``.

    A path starts at its source and excludes the node itself. Ties are broken lexicographically.

    Each level is written once, as a version under ``state_path``. This truncates the lineage and
    lets Spark see whether the frontier is small enough to broadcast. The search ends at the first
    empty level, or pauses at ``stop_after`` hops. A call with the same ``state_path`` resumes it,
    provided that the edges and sources are unchanged.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    start = sources.select(
        "node", F.lit(0).alias("hops"), F.array().cast("array<string>").alias("path")
    )
    store = VersionStore(spark, state_path or scratch_path(spark, "search"))
    if state_path:
        store.claim(edges=digest(edges), sources=digest(sources.select("node")))
    level_paths = list(store.complete().values())
    read_levels = spark.read.schema(start.schema).parquet
    join_edges = make_edge_joiner(edges)

    def expand_frontier(is_small_frontier: bool) -> DataFrame:
        out_edges = join_edges(
            read_levels(level_paths[-1]).withColumnRenamed("node", "from_node")
        )
        reached = out_edges.groupBy(F.col("to_node").alias("node")).agg(
            (F.min("hops") + 1).alias("hops"),
            F.min(F.array_append("path", F.col("from_node"))).alias("path"),
        )
        return _filter_unvisited(reached, read_levels(*level_paths), is_small_frontier)

    def write_level(level: DataFrame) -> int:
        observation = Observation()
        with store.writing(len(level_paths)) as path:
            level.observe(observation, F.count("*").alias("nodes")).write.parquet(path)
        level_paths.append(path)
        return observation.get["nodes"]

    if level_paths:
        frontier_size = read_levels(level_paths[-1]).count()
        visited_size = read_levels(*level_paths).count()
    else:
        frontier_size = visited_size = write_level(start)
    while frontier_size and (stop_after is None or len(level_paths) <= stop_after):
        is_small_frontier = (
            visited_size > MOST_MOVABLE_NODES
            and frontier_size <= SMALL_FRONTIER_RATIO * visited_size
        )
        frontier_size = write_level(expand_frontier(is_small_frontier))
        visited_size += frontier_size
    return read_levels(*level_paths)


def with_unreached(reached: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return all nodes, with null ``hops`` and ``path`` for those the search did not reach."""
    return nodes.join(reached, "node", "left")


def search_progress(reached: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the newly reached, total reached and unreached nodes at each search level."""
    level_counts = reached.groupBy(F.col("hops").alias("round_number")).agg(
        F.count("*").alias("newly_reached")
    )
    running_total = F.sum("newly_reached").over(Window.orderBy("round_number"))
    node_count = nodes.agg(F.count("*")).scalar()
    progress = level_counts.withColumn("total_reached", running_total)
    return progress.withColumn("unreached", node_count - F.col("total_reached"))


def _classify_route(match: Column, hops: Column) -> Column:
    return (
        F.when(match.isNull(), "unknown")
        .when(hops.isNull(), "unreachable")
        .when(hops == 0, "same_airport")
        .when(hops == 1, "direct")
        .otherwise("multi_hop")
        .alias("verdict")
    )


def route_report(paths: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return the ``verdict``, minimum ``hops`` and full ``route`` for each distinct ``destination``.
    Destinations are matched to nodes case-insensitively."""
    targets = destinations.select("destination").dropna().distinct()
    route_info = F.struct("hops", F.array_append("path", F.col("node")).alias("route"))
    shortest_routes = (
        paths.join(targets, F.upper("node") == F.upper("destination"))
        .groupBy("destination")
        .agg(
            F.min(F.when(F.col("hops").isNotNull(), route_info)).alias("way"),
            F.lit(True).alias("known"),
        )
    )
    report = targets.join(shortest_routes, "destination", "left")
    return report.select(
        "destination",
        _classify_route(F.col("known"), F.col("way.hops")),
        "way.hops",
        "way.route",
    )


def routes_by_node(paths: DataFrame, destinations: DataFrame) -> DataFrame:
    """Like ``route_report``, but return one row for each ``node`` that a destination matches."""
    targets = materialize(destinations.select("destination").dropna().distinct())
    route_info = F.when(
        F.col("hops").isNotNull(),
        F.struct("hops", F.array_append("path", F.col("node")).alias("route")),
    )
    matched = paths.join(targets, F.upper("node") == F.upper("destination"))
    report = targets.join(
        matched.groupBy("destination", "node").agg(F.min(route_info).alias("way")),
        "destination",
        "left",
    )
    return report.select(
        "destination",
        "node",
        _classify_route(F.col("node"), F.col("way.hops")),
        "way.hops",
        "way.route",
    )


def was_flown() -> Column:
    """Return a predicate for flights that were neither cancelled nor diverted."""
    return ~F.col("cancelled").eqNullSafe(1) & ~F.col("diverted").eqNullSafe(1)


def flown_edges(flights: DataFrame) -> DataFrame:
    """Return one edge for each route with at least one completed flight."""
    return (
        flights.filter(was_flown())
        .select("origin", "dest")
        .distinct()
        .toDF("from_node", "to_node")
    )


def _propagate_origins(state: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate ``within_0``, the bitmask of origins that have reached each node, by ``HOPS_PER_PASS``
    hops, adding a ``within_<n>`` column per hop. ``links`` must include a self-loop for every node.
    """
    is_self_loop = F.col("from_node") == F.col("to_node")
    for hop in range(HOPS_PER_PASS):
        mask_cols = [f"within_{i}" for i in range(hop + 1)]
        state = (
            state.join(links, F.col("node") == F.col("from_node"))
            .groupBy(F.col("to_node").alias("node"), "word")
            .agg(
                *[
                    F.bit_or(F.when(is_self_loop, F.col(name)).otherwise(0)).alias(name)
                    for name in mask_cols
                ],
                F.bit_or(mask_cols[-1]).alias(f"within_{hop + 1}"),
            )
        )
    return state


def all_pairs_hops(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each ``origin`` to every other reachable ``dest``.

    All origins are searched at once using 64-bit masks, so pairs are expanded only in the result.
    The result is still quadratic in the number of nodes, so this is intended for graphs such as
    the airport network, which does not grow with the number of flights.
    """
    edge_and_loops = F.stack(
        F.lit(3), "from_node", "to_node", "from_node", "from_node", "to_node", "to_node"
    )
    links = materialize(
        edges.select(edge_and_loops.alias("from_node", "to_node")).distinct()
    )
    node_id = F.monotonically_increasing_id()
    nodes = links.filter(F.col("from_node") == F.col("to_node")).select(
        "from_node", node_id.alias("number")
    )
    origins = materialize(nodes).selectExpr(
        "from_node AS origin",
        "number DIV 64 AS word",
        "shiftleft(1L, int(number % 64)) AS bit",
    )
    masks = [F.col(f"within_{hop}") for hop in range(HOPS_PER_PASS + 1)]
    mask_deltas = [
        after.bitwiseXOR(before) for before, after in itertools.pairwise(masks)
    ]
    state, pass_results = origins, []
    while True:
        propagated = materialize(
            _propagate_origins(state.toDF("node", "word", "within_0"), links)
        )
        newly_reached = propagated.select(
            "node", "word", F.posexplode(F.array(*mask_deltas)).alias("hop", "gain")
        )
        pass_results.append(
            newly_reached.withColumn(
                "hops", F.col("hop") + 1 + HOPS_PER_PASS * len(pass_results)
            )
        )
        if propagated.filter(mask_deltas[-1] != 0).isEmpty():
            break
        state = propagated.select("node", "word", masks[-1])
    newly_reached = functools.reduce(DataFrame.union, pass_results).filter(
        F.col("gain") != 0
    )
    pairs = newly_reached.join(origins, "word").filter(
        F.col("gain").bitwiseAND(F.col("bit")) != 0
    )
    return pairs.select("origin", F.col("node").alias("dest"), "hops")


def one_stop_alternatives(edges: DataFrame) -> DataFrame:
    """For each edge, return the number of two-hop alternatives and the smallest intermediate node.

    Candidates are generated from the edge's lower-degree endpoint, so a hub's incoming edges are
    never cross joined with its outgoing edges. For m edges, this produces at most O(m**1.5)
    candidates.
    """
    edge_keys = ["from_node", "to_node"]
    non_loop_edges = materialize(edges.filter(F.col("from_node") != F.col("to_node")))
    out_degrees = non_loop_edges.groupBy("from_node").agg(F.count("*").alias("leaving"))
    in_degrees = non_loop_edges.groupBy("to_node").agg(F.count("*").alias("entering"))
    search_forward = (F.col("leaving") <= F.col("entering")).alias("from_start")
    # Spark splits skewed join partitions only if neither side comes directly from an aggregation.
    routes = materialize(
        non_loop_edges.join(materialize(out_degrees), "from_node")
        .join(materialize(in_degrees), "to_node")
        .select(*edge_keys, search_forward)
    )
    first_legs = non_loop_edges.toDF("from_node", "via")
    second_legs = non_loop_edges.toDF("via", "to_node")
    forward = routes.filter("from_start").join(first_legs, "from_node")
    backward = routes.filter(~F.col("from_start")).join(second_legs, "to_node")
    two_hop_paths = forward.join(
        second_legs, second_legs.columns, "left_semi"
    ).unionByName(backward.join(first_legs, first_legs.columns, "left_semi"))
    return (
        two_hop_paths.unionByName(non_loop_edges, allowMissingColumns=True)
        .groupBy(*edge_keys)
        .agg(F.count("via").alias("via_count"), F.min("via").alias("first_via"))
    )
