"""Jobs over route graphs stored as adjacency lists in text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.operators import graph, round_trips
from layover.sources.adjacency import (
    extract_edges,
    extract_nodes,
    parse_adjacency,
    extract_saved_paths,
    format_bfs_lines,
    extract_source_nodes,
)
from layover.sources.masters import read_airports
from layover.sources.tables import is_table
from layover.sources.text import read_lines, write_lines
from layover.workspace import materialize


def _read_graph(spark: SparkSession, path: str) -> DataFrame:
    """Parse and materialize the adjacency list, since edges, sources and nodes all derive from it."""
    return materialize(
        parse_adjacency(read_lines(spark, path)).select("node", "neighbors", "status")
    )


def _read_destinations(spark: SparkSession, path: str) -> DataFrame:
    if is_table(spark, path):
        return read_airports(spark, path).select(F.col("iata").alias("destination"))
    return read_lines(spark, path).select(F.col("line").alias("destination"))


def _run_bfs(
    adjacency: DataFrame, state_path: str | None, stop_after: int | None = None
) -> DataFrame:
    edges = extract_edges(adjacency)
    sources = extract_source_nodes(adjacency)
    return graph.breadth_first_search(edges, sources, state_path, stop_after)


def bfs_fewest_hops(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str | None = None,
) -> DataFrame:
    """Find the minimum hop count and one shortest path to every node, and write them as an adjacency list.

    If ``state_path`` is set, an interrupted search of the same graph resumes from its saved state.
    """
    adjacency = _read_graph(spark, input_path)
    paths = materialize(
        graph.with_unreached(_run_bfs(adjacency, state_path), extract_nodes(adjacency))
    )
    write_lines(format_bfs_lines(paths, adjacency), F.col("line"), output_path)
    return paths.select("node", "hops", "path")


def bfs_advance(
    spark: SparkSession, input_path: str, state_path: str, stop_after: int | None = None
) -> DataFrame:
    """Start or resume a checkpointed BFS, running up to ``stop_after`` hops or to completion.

    Return the progress of each level so far.
    """
    adjacency = _read_graph(spark, input_path)
    return graph.search_progress(
        _run_bfs(adjacency, state_path, stop_after), extract_nodes(adjacency)
    )


def route_report(
    spark: SparkSession,
    input_path: str,
    destinations_path: str,
    output_path: str,
    state_path: str | None = None,
) -> DataFrame:
    """Write a table of each destination's reachability and route from the source.

    Destinations are read from a text file with one code per line, or from the airports table.
    """
    adjacency = _read_graph(spark, input_path)
    paths = graph.with_unreached(
        _run_bfs(adjacency, state_path), extract_nodes(adjacency)
    )
    return materialize(
        graph.route_report(paths, _read_destinations(spark, destinations_path)),
        output_path,
    )


def saved_route_report(
    spark: SparkSession, search_path: str, destinations_path: str, output_path: str
) -> DataFrame:
    """Write a table of routes to the given destinations using the output of bfs-fewest-hops.

    The search is not rerun. Each destination gets one row per node it matches, case-insensitively.
    """
    paths = extract_saved_paths(parse_adjacency(read_lines(spark, search_path)))
    return materialize(
        graph.routes_by_node(paths, _read_destinations(spark, destinations_path)),
        output_path,
    )


def round_trip_groups(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a table of the route graph's strongly connected components."""
    adjacency = _read_graph(spark, input_path)
    return materialize(
        round_trips.strongly_connected_components(
            extract_nodes(adjacency), extract_edges(adjacency)
        ),
        output_path,
    )
