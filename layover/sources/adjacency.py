"""Route graphs as adjacency lists, in lines of ``node<TAB>hops:neighbors:parents:status``.

Both lists are comma-separated. A node may have several lines, whose neighbors are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.parsing import to_int, with_columns_no_pushdown
from layover.functions.strings import joined, split_fields

# BFS node statuses: unvisited, source and visited.
UNSEEN, SOURCE, REACHED = 0, 1, 3
# Hop counts at or above the first value mean "unknown"; the second is the sentinel used on write.
LEAST_UNKNOWN_HOPS = 200_000_000
UNKNOWN_HOPS = 2_000_000_000


def _parse_node_list(text: Column) -> Column:
    return F.array_remove(split_fields(text), "")


def validate_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``node``, ``hops``, ``neighbors``, ``parents``, ``status`` and ``is_valid`` to raw lines."""
    key_value_df = with_columns_no_pushdown(
        lines, halves=split_fields(F.col("line"), "\t")
    )
    fields_df = with_columns_no_pushdown(
        key_value_df, fields=split_fields(F.get("halves", 1), ":")
    )
    hops, neighbors, parents, status = (
        F.get("fields", position) for position in range(4)
    )
    node = F.get("halves", 0)
    hops = to_int(hops)
    status = to_int(status)
    is_well_formed = (F.size("halves") == 2) & (F.size("fields") == 4) & (node != "")
    parsed_columns = {
        "node": node,
        "hops": F.when(hops < LEAST_UNKNOWN_HOPS, hops),
        "neighbors": _parse_node_list(neighbors),
        "parents": _parse_node_list(parents),
        "status": status,
        "is_valid": is_well_formed & hops.isNotNull() & status.isNotNull(),
    }
    return fields_df.withColumns(parsed_columns).drop("halves", "fields")


def parse_adjacency(lines: DataFrame) -> DataFrame:
    return validate_adjacency(lines).filter("is_valid")


def extract_edges(adjacency: DataFrame) -> DataFrame:
    """Return the distinct directed edges as ``from_node`` and ``to_node``."""
    edges = adjacency.select(
        F.col("node").alias("from_node"), F.explode("neighbors").alias("to_node")
    )
    return edges.distinct()


def extract_nodes(adjacency: DataFrame) -> DataFrame:
    """Return each distinct ``node``; ``has_line`` is false if it appears only as a neighbor."""
    exploded_nodes = F.posexplode(F.array_prepend("neighbors", F.col("node"))).alias(
        "position", "node"
    )
    return (
        adjacency.select(exploded_nodes)
        .groupBy("node")
        .agg((F.min("position") == 0).alias("has_line"))
    )


def extract_source_nodes(adjacency: DataFrame) -> DataFrame:
    return adjacency.filter(F.col("status") == SOURCE).select("node").distinct()


def extract_saved_paths(adjacency: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and ``path`` per line of a completed BFS, with null hops if unreached."""
    hops = F.when(F.col("status") == REACHED, F.col("hops"))
    return adjacency.select("node", hops.alias("hops"), F.col("parents").alias("path"))


def _format_node_list(column: str) -> Column:
    """Concatenate an array of node names, with a trailing comma after each."""
    return F.array_join(F.array_append(column, ""), ",")


def format_bfs_lines(paths: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Format adjacency lines with the hops and paths that BFS found for ``extract_nodes(adjacency)``.

    Each node keeps its original number of lines, so a hub's neighbors are never collected into one row.
    """
    status = F.when(F.col("hops").isNull(), UNSEEN).otherwise(REACHED)
    hops = F.coalesce("hops", F.lit(UNKNOWN_HOPS))
    state = joined(
        [hops, _format_node_list("neighbors"), _format_node_list("path"), status],
        ":",
        missing="",
    )
    # Use an inner join and a union: in an outer join, Spark could not split a skewed node's partition.
    with_lines = paths.join(adjacency.select("node", "neighbors"), "node")
    without_lines = paths.filter(~F.col("has_line"))
    combined_df = with_lines.unionByName(without_lines, allowMissingColumns=True)
    return combined_df.select(joined(["node", state], "\t").alias("line"))
