"""Check each nearest-neighbor search strategy against brute force."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from layover.jobs import models as jobs
from layover.operators import block_search, neighbors, proximity
from layover.plans import classifiers
from layover.plans.tables import table_path
from layover.sources.samples import MEASURES, read_samples
from layover.workspace import materialize
from tests.builders import make_df, read_output_lines, write_files
from tests.comparison import assert_rows, get_query_plan, sql_rows

SAMPLE_SCHEMA = {"line_id": "bigint", "features": "array<double>", "label": "string"}


def make_edge_case_points(dimensions, size=300):
    """Generate sparse and dense clusters, a grid with distance ties, duplicates (about a third) and outliers."""
    rng = np.random.default_rng(dimensions)
    point_sets = [
        rng.normal(0, 5, (size, dimensions)).round(2),
        rng.normal(3, 0.01, (size // 2, dimensions)).round(4),
        rng.integers(-1, 2, (size // 2, dimensions)),
        np.ones((size, dimensions)),
        rng.normal(0, 1e7, (4, dimensions)).round(),
    ]
    return rng.permutation(np.vstack(point_sets))


def make_samples_df(spark, points):
    return make_df(
        spark,
        SAMPLE_SCHEMA,
        [(line_id, point, "x") for line_id, point in enumerate(points.tolist())],
    )


def ranked(points, query):
    squared_distances = sum((axis - value) ** 2 for axis, value in zip(points.T, query))
    return np.argsort(squared_distances.round(8), kind="stable").tolist()


@pytest.mark.parametrize(("dimensions", "count"), [(1, 3), (4, 1), (7, 5)])
def test_knn_self_join_matches_brute_force(spark, configure, dimensions, count):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    points = make_edge_case_points(dimensions)
    result = neighbors.knn_self_join(make_samples_df(spark, points), dimensions, count)
    expected = [
        (
            line_id,
            [
                neighbor_id
                for neighbor_id in ranked(points, point)
                if neighbor_id != line_id
            ][:count],
        )
        for line_id, point in enumerate(points)
    ]
    assert_rows(result.select("line_id", "neighbors.line_id"), expected)


@pytest.mark.parametrize("most_shipped", [0, 10_000], ids=["joined", "shipped"])
@pytest.mark.parametrize("sample_count", [2, 900])
def test_knn_join_matches_brute_force(spark, configure, most_shipped, sample_count):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    points = make_edge_case_points(3)[:sample_count]
    queries = np.vstack([points[:50], make_edge_case_points(3, 100) * 1.5 + 20])
    result = neighbors.knn_join(
        make_samples_df(spark, points),
        make_samples_df(spark, queries).drop("label"),
        3,
        3,
        most_shipped,
    )
    expected = [
        (line_id, ranked(points, query)[:3]) for line_id, query in enumerate(queries)
    ]
    assert_rows(result.select("line_id", "neighbors.line_id"), expected)


def test_candidate_count_is_linear_in_sample_count(spark):
    points = make_edge_case_points(4, size=5000)
    candidates = proximity.find_neighbor_candidates(
        make_samples_df(spark, points), None, 4, count=4
    )
    assert candidates.count() < 10 * len(points)


def test_knn_join_handles_k_above_block_size_in_partitions_without_samples(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(8)
    k = proximity.SAMPLES_PER_BLOCK + 4
    points = rng.normal(0, 1, (1500, 2)).round(1)
    queries = rng.normal(60, 10, (1500, 2))
    result = neighbors.knn_join(
        make_samples_df(spark, points), make_samples_df(spark, queries), 2, k
    )
    expected = [
        (line_id, ranked(points, query)[:k]) for line_id, query in enumerate(queries)
    ]
    assert_rows(result.select("line_id", "neighbors.line_id"), expected)


def test_query_with_unbounded_radius_scans_only_nearest_blocks(spark):
    samples = spark.range(65_536).selectExpr("id DIV 16 AS block", "double(id) AS x")
    queries = spark.range(5000).selectExpr(
        "id AS point", "1e6 + id AS x", "double('inf') AS reach"
    )
    candidate_blocks = block_search.find_candidate_blocks(
        queries, samples, ["x"], count=3, margin=0.0
    )
    assert_rows(candidate_blocks.groupBy("block").count(), [(4095, 5000)])


def test_samples_and_their_cells_are_not_broadcast(spark):
    samples = materialize(
        make_samples_df(spark, np.random.default_rng(0).uniform(size=(2000, 2)))
    )
    plan = get_query_plan(neighbors.leave_one_out(samples, 2))
    joins = re.findall(
        r"\(\d+\) (\w+Join)\nLeft keys \[1\]: .*?(cell|block|features)#", plan
    )
    assert set(joins) == {
        ("SortMergeJoin", key) for key in ("cell", "block", "features")
    }


def test_leave_one_out_returns_no_prediction_for_single_sample(spark):
    assert neighbors.leave_one_out(make_samples_df(spark, np.ones((1, 2))), 2).isEmpty()


def check_approximate_recall(knn_graph, data_dir):
    """Validate a 3-NN graph and return the fraction of neighbors within 1.2x the exact distance for their rank."""
    samples = dict(
        sql_rows(f"SELECT line_id, x FROM {classifiers.MEASURE_SAMPLES_SQL}", data_dir)
    )
    points = np.array(list(samples.values()))
    rows = sorted(knn_graph.collect())
    within_tolerance = []
    assert [row[:2] for row in rows] == [
        (sample_id, rank) for sample_id in sorted(samples) for rank in (1, 2, 3)
    ]
    for start in range(0, len(rows), 3):
        (line_id, *_), _, neighbor_ids, distances = zip(*rows[start : start + 3])
        point = np.array(samples[line_id])
        assert len({line_id, *neighbor_ids}) == 4
        assert np.allclose(
            distances,
            [
                np.linalg.norm(point - samples[neighbor_id])
                for neighbor_id in neighbor_ids
            ],
        )
        assert list(distances) == sorted(distances)
        exact_distances = np.sort(np.linalg.norm(points - point, axis=1))[1:4]
        within_tolerance.extend(np.array(distances) <= 1.2 * exact_distances + 1e-9)
    return np.mean(within_tolerance)


def test_neighbor_graph_satisfies_approximation_bound(spark, data_dir):
    samples = read_samples(spark, table_path(data_dir, "sample_lines"), MEASURES)
    assert (
        check_approximate_recall(
            neighbors.neighbor_graph(samples, 4, count=3, slack=1.2), data_dir
        )
        == 1
    )


def test_approx_nearest_neighbors_has_high_recall_without_joins(
    spark, configure, data_dir
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    knn_graph = classifiers.approx_nearest_neighbors(spark, data_dir)
    assert check_approximate_recall(knn_graph, data_dir) > 0.97
    assert "Join" not in get_query_plan(knn_graph)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_approx_neighbor_graph_returns_all_pairs_for_small_input(spark, size):
    knn_graph = neighbors.approx_neighbor_graph(
        make_samples_df(spark, np.zeros((size, 2))), 2, count=3
    )
    assert_rows(
        knn_graph.select("line_id", "neighbor_id"),
        list(itertools.permutations(range(size), 2)),
    )


@pytest.mark.parametrize("most_shipped", [0, 10], ids=["joined", "shipped"])
def test_distance_at_rounding_midpoint_is_rounded_once(spark, most_shipped):
    origin = [0.0] * 4
    rows = [
        (1, [0.00005, 0.00005, 0.0, 0.0], "a"),
        (2, origin, "a"),
        (3, origin, "b"),
        (4, origin, "b"),
    ]
    samples = make_df(spark, SAMPLE_SCHEMA, rows).coalesce(1)
    queries = make_df(spark, SAMPLE_SCHEMA, rows[1:2]).select("features")
    result = neighbors.knn_join(samples, queries, 4, 3, most_shipped)
    assert_rows(
        result.select("neighbors.line_id", neighbors.majority_label()),
        [([2, 3, 4], "b")],
    )


def test_neighbor_graph_ranks_by_full_precision_distance(spark):
    points = np.array([[0.3], [0.4], [0.2]])
    assert points[1] - points[0] > points[0] - points[2]
    knn_graph = neighbors.neighbor_graph(
        make_samples_df(spark, points), 1, count=2, slack=1.2
    )
    assert_rows(
        knn_graph.filter("line_id = 0").select("place", "neighbor_id"), [(1, 2), (2, 1)]
    )


def test_knn_classify_uses_numeric_distances_and_breaks_ties_by_label(
    spark, tmp_path, out
):
    training = [
        '2 "fern2"',
        "3 fern2",
        '10 "moss"',
        "11 moss",
        "100 b",
        "101 a",
        "102 c",
    ]
    training = write_files(
        tmp_path / "training", {"a.txt": training[::2], "b.txt": training[1::2]}
    )
    queries_path = write_files(tmp_path / "probes", {"p.txt": ["0", "99.5", "oops"]})
    jobs.knn_classify(spark, queries_path, training, out, feature_count=1)
    assert sorted(read_output_lines(out)) == ["0\tfern2", "99.5\ta"]
