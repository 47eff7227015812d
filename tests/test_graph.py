from __future__ import annotations

import itertools
import random
from collections import defaultdict
from pathlib import Path

import pytest

from layover.jobs import routes as jobs
from layover.operators import graph, round_trips
from layover.plans import routes as plans
from layover.sources.versions import StaleStateError, VersionStore
from tests.builders import make_df, read_output_lines, write_files
from tests.comparison import assert_rows, sql_rows
from tests.failures import InjectedFailure, stopping_before_commit

EDGE_SCHEMA = {"from_node": "string", "to_node": "string"}
GRAPH = [
    "S\t0:B,A,::1",
    "A\t7:C,A,:old,:0",
    "B\t200000000:C,S,::0",
    "B\t0:D::0",
    "ISLE\t0:S,::0",
]


def shortest_paths(edges, source):
    paths, frontier = {source: []}, {source}
    while frontier:
        candidates = sorted(
            ([*paths[src], src], dst)
            for src, dst in edges
            if src in frontier and dst not in paths
        )
        frontier = {node for _, node in candidates}
        for path, node in candidates:
            paths.setdefault(node, path)
    return paths


def test_bfs_writes_final_state_as_adjacency_lines(spark, tmp_path, out):
    jobs.bfs_fewest_hops(spark, write_files(tmp_path / "in", {"g.txt": GRAPH}), out)
    assert sorted(read_output_lines(out)) == [
        "A\t1:C,A,:S,:3",
        "B\t1:C,S,:S,:3",
        "B\t1:D,:S,:3",
        "C\t2::S,A,:3",
        "D\t2::S,B,:3",
        "ISLE\t2000000000:S,::0",
        "S\t0:B,A,::3",
    ]


def test_destination_matching_is_case_insensitive(spark, tmp_path, out):
    routes_path = write_files(tmp_path / "in", {"g.txt": GRAPH})
    destinations_path = write_files(
        tmp_path / "wanted", {"w.txt": ["s", "a", "C", "C", "isle", " A"]}
    )
    assert_rows(
        jobs.route_report(spark, routes_path, destinations_path, out),
        [
            ("s", "same_airport", 0, ["S"]),
            ("a", "direct", 1, ["S", "A"]),
            ("C", "multi_hop", 2, ["S", "A", "C"]),
            ("isle", "unreachable", None, None),
            (" A", "unknown", None, None),
        ],
    )


def test_bfs_restart_ignores_uncommitted_level_and_reuses_committed_levels(
    spark, tmp_path, out
):
    chain = [f"n{i}\t0:n{i + 1},::{int(i == 0)}" for i in range(4)]
    routes_path = write_files(tmp_path / "in", {"g.txt": [*chain, "apart\t0:::0"]})
    assert_rows(
        jobs.bfs_advance(spark, routes_path, out, stop_after=1),
        [(0, 1, 1, 5), (1, 1, 2, 4)],
    )
    with stopping_before_commit(after=1), pytest.raises(InjectedFailure):
        jobs.bfs_advance(spark, routes_path, out)
    committed = VersionStore(spark, out).complete()
    assert list(committed) == [0, 1, 2] and len(list(Path(out).glob("v*"))) == 4

    assert_rows(
        jobs.bfs_advance(spark, routes_path, out),
        [(n, 1, n + 1, 5 - n) for n in range(5)],
    )
    assert committed.items() <= VersionStore(spark, out).complete().items()
    assert len(list(Path(out).glob("v*"))) == 7


@pytest.mark.parametrize(
    "changed", [["S\t0:B,::1"], ["S\t0:A,::0", "A\t0:::1"]], ids=["edge", "source"]
)
def test_bfs_restart_rejects_changed_graph(spark, tmp_path, out, changed):
    jobs.bfs_advance(
        spark,
        write_files(tmp_path / "old", {"g.txt": ["S\t0:A,::1"]}),
        out,
        stop_after=1,
    )
    with pytest.raises(StaleStateError):
        jobs.bfs_advance(spark, write_files(tmp_path / "new", {"g.txt": changed}), out)


def test_route_report_from_saved_bfs_state(spark, tmp_path, out):
    state_lines = [
        "S\t0:B,::3",
        "B\t1:C,:S,:3",
        "B\t1:S,:S,:3",
        "C\t2::S,B,:3",
        "c\t2000000000:::0",
    ]
    state_path = write_files(tmp_path / "in", {"g.txt": state_lines})
    destinations_path = write_files(tmp_path, {"w.txt": "s\nB\nC\nC\nX"})
    assert_rows(
        jobs.saved_route_report(spark, state_path, f"{destinations_path}/w.txt", out),
        [
            ("s", "S", "same_airport", 0, ["S"]),
            ("B", "B", "direct", 1, ["S", "B"]),
            ("C", "C", "multi_hop", 2, ["S", "B", "C"]),
            ("C", "c", "unreachable", None, None),
            ("X", None, "unknown", None, None),
        ],
    )


def reference_strong_components(nodes, edges):
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        predecessors[dst].add(src)

    def find_reachable(start, adjacency, allowed_nodes):
        visited = frontier = {start}
        while (
            frontier := {
                dst
                for src in frontier
                for dst in adjacency[src]
                if dst in allowed_nodes
            }
            - visited
        ):
            visited = visited | frontier
        return visited

    remaining = set(nodes) | set(predecessors)
    while remaining:
        component = find_reachable(
            min(remaining),
            predecessors,
            find_reachable(min(remaining), successors, remaining),
        )
        remaining -= component
        yield from itertools.product(component, [min(component)], [len(component)])


def test_strongly_connected_components_match_reference_implementation(spark, data_dir):
    rows = sql_rows(
        f"SELECT node, neighbors FROM ({plans.ADJACENCY_LOAD_SQL})", data_dir
    )
    expected = reference_strong_components(
        dict(rows), [(src, dst) for src, neighbors in rows for dst in neighbors]
    )
    assert_rows(plans.round_trip_groups(spark, data_dir), list(expected))


def test_cycles_linked_by_one_way_edges_are_separate_components(spark, tmp_path, out):
    sizes = {"a": 300, "b": 2, "c": 5, "d": 1}
    edges = [
        (f"{cycle}{n}", f"{cycle}{(n + 1) % size}")
        for cycle, size in sizes.items()
        for n in range(size)
    ]
    edges += [("b0", "a7"), ("a9", "d0"), ("d0", "c1")]
    routes_path = write_files(
        tmp_path / "in", {"g.txt": [f"{src}\t0:{dst},::0" for src, dst in edges]}
    )
    expected = [
        (f"{cycle}{n}", f"{cycle}0", size)
        for cycle, size in sizes.items()
        for n in range(size)
    ]
    assert_rows(jobs.round_trip_groups(spark, routes_path, out), expected)


def test_hub_neighbors_are_excluded_from_full_component_search(spark, monkeypatch):
    edge_counts = []
    original_trim = round_trips._trimmed

    def spy_trim(edges_df):
        edge_counts.append(edges_df.count())
        return original_trim(edges_df)

    monkeypatch.setattr(round_trips, "_trimmed", spy_trim)
    edges = [
        edge
        for n in range(200)
        for edge in itertools.permutations(["hub", f"spoke{n}"])
    ]
    detour_edges = list(
        itertools.pairwise(
            ["spoke0", *[f"stop{n}" for n in range(40)], "spoke1", "dead end"]
        )
    )
    edges += detour_edges
    nodes = {node for edge in edges for node in edge}
    nodes_df = make_df(spark, {"node": "string"}, zip(nodes))
    components = round_trips.strongly_connected_components(
        nodes_df, make_df(spark, EDGE_SCHEMA, edges)
    )
    assert_rows(components, list(reference_strong_components(nodes, edges)))
    assert max(edge_counts) <= len(detour_edges)


def test_bfs_on_bucketed_graph_with_salted_hub_matches_reference(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(graph, "MOST_MOVABLE_EDGES", 0)
    monkeypatch.setattr(graph, "BAND_EDGES", 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(200)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)}
    edges |= {("start", "hub"), *(("hub", node) for node in nodes[:100])}
    sources = make_df(spark, {"node": "string"}, [("start",)])
    result = graph.breadth_first_search(make_df(spark, EDGE_SCHEMA, edges), sources)
    paths = shortest_paths(edges, "start")
    assert_rows(result, [(node, len(path), path) for node, path in paths.items()])


def test_resumed_bfs_with_small_frontier_does_not_revisit_nodes(
    spark, monkeypatch, out
):
    monkeypatch.setattr(graph, "MOST_MOVABLE_NODES", 0)
    edges = {("start", f"n{i}") for i in range(50)}
    edges |= {
        ("n7", "a"),
        ("a", "b"),
        ("a", "n3"),
        ("b", "b"),
        ("b", "start"),
        ("b", "c"),
        ("c", "a"),
    }
    bfs_args = (
        make_df(spark, EDGE_SCHEMA, edges),
        make_df(spark, {"node": "string"}, [("start",)]),
        out,
    )
    graph.breadth_first_search(*bfs_args, stop_after=3)
    expected = [
        (node, len(path), path) for node, path in shortest_paths(edges, "start").items()
    ]
    assert_rows(graph.breadth_first_search(*bfs_args), expected)


def test_all_pairs_hops_has_no_depth_limit_on_long_cycle(spark):
    cycle_edges = make_df(
        spark, EDGE_SCHEMA, [(str(i), str((i + 1) % 70)) for i in range(70)]
    )
    expected = [
        (str(src), str(dst), (dst - src) % 70)
        for src in range(70)
        for dst in range(70)
        if src != dst
    ]
    assert_rows(graph.all_pairs_hops(cycle_edges), expected)


def test_one_stop_alternatives_avoid_join_explosion_at_hub(spark):
    spokes = spark.range(100_000).selectExpr(
        "CAST(id AS STRING) AS spoke", "'hub' AS hub"
    )
    edges = spokes.union(spokes.select("hub", "spoke")).union(
        make_df(spark, EDGE_SCHEMA, [("1", "2")])
    )
    alternatives = graph.one_stop_alternatives(edges.toDF(*EDGE_SCHEMA))
    expected = [("1", "2", 1, "hub"), ("1", "hub", 1, "2"), ("hub", "2", 1, "1")]
    assert_rows(alternatives.filter("via_count > 0"), expected)
