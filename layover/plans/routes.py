"""Reachability in the route graph and in the network actually flown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.jobs import loads
from layover.jobs import routes as jobs
from layover.operators import graph, itineraries
from layover.plans.sql import int_sql, upper_sql
from layover.plans.tables import load_flights, load_lines, table_path
from layover.sources.adjacency import extract_edges, parse_adjacency
from layover.workspace import scratch_path


def adjacency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid adjacency lines into a table and read it back."""
    output_path = scratch_path(spark, "graph")
    return loads.adjacency_load(spark, table_path(data_dir, "route_lines"), output_path)


ADJACENCY_LOAD_SQL = rf"""
SELECT line_id, split_part(line, chr(9), 1) AS node,
    CASE WHEN {int_sql("f[1]")} < 200000000 THEN f[1]::INT END AS hops,
    regexp_extract_all(f[2], '[^,]+') AS neighbors, regexp_extract_all(f[3], '[^,]+') AS parents,
    f[4]::INT AS status
FROM (SELECT *, string_split(split_part(line, chr(9), 2), ':') AS f FROM route_lines
      WHERE regexp_full_match(line, '[^\t]+\t[^\t]*'))
WHERE len(f) = 4 AND {int_sql("f[1]")} IS NOT NULL AND {int_sql("f[4]")} IS NOT NULL"""

BFS_CTE_SQL = f"""
WITH RECURSIVE adjacency AS MATERIALIZED ({ADJACENCY_LOAD_SQL}),
edges AS MATERIALIZED (
    SELECT DISTINCT node AS from_node, unnest(neighbors) AS to_node FROM adjacency),
reached(node, hops, path) USING KEY (node) AS (
    SELECT DISTINCT node, 0, []::VARCHAR[] FROM adjacency WHERE status = 1
    UNION ALL
    SELECT to_node, min(hops) + 1, min(list_append(path, node))
    FROM reached JOIN edges ON node = from_node
    WHERE to_node NOT IN (SELECT node FROM recurring.reached) GROUP BY 1),
paths AS (
    FROM (SELECT node FROM adjacency UNION SELECT to_node FROM edges) LEFT JOIN reached USING (node))"""


def bfs_fewest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum hop count and one shortest path from the source to every node."""
    output_path = scratch_path(spark, "searched-graph")
    return jobs.bfs_fewest_hops(spark, table_path(data_dir, "route_lines"), output_path)


BFS_FEWEST_HOPS_SQL = f"{BFS_CTE_SQL} SELECT node, hops, path FROM paths"


def bfs_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a BFS after two hops, resume it in a second run and return the progress per round."""
    routes_path = table_path(data_dir, "route_lines")
    state_path = scratch_path(spark, "search")
    jobs.bfs_advance(spark, routes_path, state_path, stop_after=2)
    return jobs.bfs_advance(spark, routes_path, state_path)


BFS_RESTART_SQL = f"""{BFS_CTE_SQL}
SELECT hops AS round_number, count(*) AS newly_reached,
    sum(count(*)) OVER (ORDER BY hops)::BIGINT AS total_reached,
    (SELECT count(*) FROM paths) - sum(count(*)) OVER (ORDER BY hops)::BIGINT AS unreached
FROM reached GROUP BY 1"""


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed airport is reachable from the source, and by which route."""
    routes_path = table_path(data_dir, "route_lines")
    airports_path = table_path(data_dir, "airports")
    return jobs.route_report(
        spark, routes_path, airports_path, scratch_path(spark, "route-report")
    )


ROUTE_REPORT_SQL = f"""{BFS_CTE_SQL}
SELECT iata AS destination,
    CASE WHEN count(node) = 0 THEN 'unknown' WHEN min(hops) IS NULL THEN 'unreachable'
         WHEN min(hops) = 0 THEN 'same_airport' WHEN min(hops) = 1 THEN 'direct'
         ELSE 'multi_hop' END AS verdict,
    min(hops) AS hops,
    first(list_append(path, node) ORDER BY hops, path, node) FILTER (hops IS NOT NULL) AS route
FROM airports LEFT JOIN paths ON {upper_sql("iata")} = {upper_sql("node")}
WHERE iata IS NOT NULL GROUP BY 1"""


def round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each node with its strongly connected component."""
    return jobs.round_trip_groups(
        spark, table_path(data_dir, "route_lines"), scratch_path(spark, "groups")
    )


def one_stop_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of one-stop alternatives and the alphabetically first stop per direct route."""
    adjacency = parse_adjacency(load_lines(spark, data_dir, "route_lines"))
    return graph.one_stop_alternatives(extract_edges(adjacency))


ONE_STOP_ALTERNATIVES_SQL = f"""
WITH edges AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT node AS from_node, unnest(neighbors) AS to_node FROM ({ADJACENCY_LOAD_SQL}))
    WHERE from_node <> to_node)
SELECT from_node, to_node, count(via) AS via_count, min(via) AS first_via
FROM edges LEFT JOIN (
    SELECT a.from_node, b.to_node, a.to_node AS via
    FROM edges a JOIN edges b ON a.to_node = b.from_node) USING (from_node, to_node)
GROUP BY 1, 2"""


def flown_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count between all pairs of airports over the routes actually flown."""
    return graph.all_pairs_hops(graph.flown_edges(load_flights(spark, data_dir)))


FLOWN_NETWORK_HOPS_SQL = """
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT DISTINCT origin, dest FROM flights
    WHERE cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1),
trips(origin, dest, hops) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM legs
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT trips.origin, legs.dest, hops + 1
        FROM trips JOIN legs ON trips.dest = legs.origin)
    ANTI JOIN recurring.trips USING (origin, dest))
SELECT * FROM trips WHERE origin <> dest"""


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest origin for each date, allowing
    at least 30 minutes per transfer."""
    flights = load_flights(spark, data_dir)
    return itineraries.earliest_arrivals(
        flights, itineraries.find_busiest_origin(flights), transfer_minutes=30
    )
