from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from layover.llm import queries
from layover.llm.bit_slices import build_index, search
from layover.llm.cap_filters import CapFilters, normalise_rows
from layover.llm.embedding_dedup import cluster_embeddings
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    reference_components,
    table,
    collect_sorted,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
LABELLED_VECTOR_SCHEMA = f"{VECTOR_SCHEMA}, label int"
INVALID_VECTORS = [None, [1.0, None, 0.0], [math.nan, 1.0, 1.0], [1.0, -math.inf, 1.0]]


def top_k_by_brute_force(rows, query_rows, scale, k):
    for query_id, query in query_rows:
        scores = [
            (
                -sum(
                    math.floor(scale * x) * math.floor(scale * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("scale", "dimensions"), [(1, 3), (64, 33), (10**6, 5)])
def test_top_k_matches_brute_force_across_blocks(spark, scale, dimensions):
    rows = list(
        enumerate(
            np.random.default_rng(1).standard_normal((400, dimensions)).tolist(), -20
        )
    )
    index = build_index(table(spark, rows, VECTOR_SCHEMA), scale, block_rows=150)
    actual = search(
        index, table(spark, rows[::20], VECTOR_SCHEMA), k=7, block_queries=8
    )
    assert collect_sorted(actual) == collect_sorted(
        top_k_by_brute_force(rows, rows[::20], scale, 7)
    )


def test_search_handles_edge_cases_and_skips_invalid_rows(spark):
    rows = [
        (1, [0.0, 0.0, 0.0]),
        (2, [1.0, -1.0, 0.5]),
        (2, [1.0, -1.0, 0.5]),
        (3, [-0.01]),
        (4, []),
        (5, [2.0] * 4),
    ]
    invalid_rows = [*enumerate(INVALID_VECTORS, 10), (None, [1.0, 1.0, 1.0])]
    vectors = with_conflicting_columns(table(spark, rows + invalid_rows, VECTOR_SCHEMA))
    actual = search(build_index(vectors, 64, block_rows=2), vectors, k=20)
    assert collect_sorted(actual) == collect_sorted(
        top_k_by_brute_force(rows, dict(rows).items(), 64, 20)
    )


@pytest.mark.parametrize("size", [4e7, 1e14])
def test_large_norm_vector_works_as_candidate_and_query(spark, size):
    rows = list(
        enumerate(
            [
                [size, -size, 0.5],
                *np.random.default_rng(2).standard_normal((30, 3)).tolist(),
            ]
        )
    )
    vectors = table(spark, rows, VECTOR_SCHEMA)
    actual = search(build_index(vectors, 64, block_rows=16), vectors, k=5)
    assert collect_sorted(actual) == collect_sorted(
        top_k_by_brute_force(rows, rows, 64, 5)
    )


@pytest.mark.parametrize(
    ("size", "message"), [(1e9, "does not fit"), (1e30, "too large to quantise")]
)
def test_raises_on_overflow(spark, size, message):
    vectors = table(
        spark, [(1, [size, 0.0, 0.0]), (2, [size, 1.0, 0.0])], VECTOR_SCHEMA
    )
    with pytest.raises(PySparkException, match=message):
        search(build_index(vectors, 64), vectors, k=1).collect()


def test_search_returns_no_rows_for_empty_index_or_queries(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert search(build_index(empty_df, 64), single_row_df, k=3).collect() == []
    assert search(build_index(single_row_df, 64), empty_df, k=3).collect() == []


def test_top_inner_products_matches_reference_sql(spark, standard_tables):
    actual = queries.top_inner_products(spark, standard_tables)
    assert_matches_sql(actual, queries.TOP_INNER_PRODUCTS_SQL, standard_tables)


def test_decoding_lists_exactly_the_filters_above_the_cutoff():
    filters = CapFilters(vectors=20, dimensions=64, min_cosine=0.98, miss_rate=0.99)
    [(coordinates, codewords)] = filters.codes
    unit_vectors = normalise_rows(np.random.default_rng(3).standard_normal((500, 64)))
    directions = np.array(
        [np.concatenate(parts) for parts in itertools.product(*codewords)]
    )
    above_cutoff = (unit_vectors @ filters.rotation)[
        :, coordinates.ravel()
    ] @ directions.T >= filters.cutoff
    row_indices, filter_ids = filters.passed(unit_vectors)
    assert above_cutoff.any()
    assert sorted(zip(row_indices, filter_ids % len(directions))) == list(
        zip(*np.nonzero(above_cutoff))
    )


@pytest.mark.parametrize("vectors", [10**3, 10**9])
def test_pairs_at_cosine_threshold_share_a_filter_at_any_table_size(vectors):
    filters = CapFilters(vectors, 64, 0.98, 1e-4)
    # Sparse vectors are the worst case for a product code over blocks of coordinates.
    basis = np.eye(filters.dimensions)
    anchors = np.tile(basis, (5, 1))
    orthogonal = np.concatenate([np.roll(basis, shift, 1) for shift in range(1, 6)])
    filter_hits = [
        set(zip(*filters.passed(unit_vectors)))
        for unit_vectors in (
            anchors,
            0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal,
        )
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 0.99 * len(
        anchors
    )
    assert len(filter_hits[0]) < 100 * len(anchors)


def test_clusters_match_brute_force_with_skewed_filter_buckets(spark):
    rng = np.random.default_rng(4)
    centers = normalise_rows(rng.standard_normal((150, 64)))
    points = np.repeat(
        centers, [150] + [2] * 149, axis=0
    ) + 0.017 * rng.standard_normal((448, 64))
    labels = rng.choice(2, len(points), p=[0.85, 0.15])
    adjacency = (normalise_rows(points) @ normalise_rows(points).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = reference_components(len(points), zip(*np.nonzero(adjacency)))
    vectors = table(
        spark,
        zip(itertools.count(), points.tolist(), labels.tolist()),
        LABELLED_VECTOR_SCHEMA,
    )
    actual = cluster_embeddings(
        vectors, within="label", miss_rate=1e-8, tile_vectors=32
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, cluster_id, i == cluster_id)
        for i, cluster_id in enumerate(components)
    ]
    assert collect_sorted(actual) == collect_sorted(expected)


def test_clustering_links_only_valid_comparable_vectors(spark):
    rows = [
        (1, [1.0, 2.0, 3.0], 0, 3, 1),
        (2, [1.0, 2.0, 3.0], 0, 3, 1),
        (2, [1.0, 2.0, 3.0], 0, 3, 1),
        (3, [1e200, 2e200, 3.1e200], 0, 3, 1),
        (4, [1.0, 2.0, 3.0], 1, 0, 4),
        (5, [1.0, 2.0, 3.0], None, 0, 5),
        (6, [1.0, 2.0, 3.0], None, 0, 6),
        (7, [1.0, 2.0, 3.0, 0.0], 0, 0, 7),
        (8, [-1.0, -2.0, -3.0], 0, 0, 8),
        (None, [1.0, 2.0, 3.0], 0, 0, None),
        *(
            (vec_id, vector, 0, 0, vec_id)
            for vec_id, vector in enumerate(
                2 * [*INVALID_VECTORS, [], [0.0, -0.0, 0.0]], 10
            )
        ),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(
            table(spark, [row[:3] for row in rows], LABELLED_VECTOR_SCHEMA)
        ),
        within="label",
    )
    expected = [
        (vec_id, degree, cluster_id, vec_id is not None and vec_id == cluster_id)
        for vec_id, _, _, degree, cluster_id in rows
    ]
    assert collect_sorted(actual) == collect_sorted(expected)


def test_embedding_duplicates_clusters_transitively_within_label(spark, tmp_path):
    angles = [(1, 0.0, 0), (2, 0.19, 0), (3, 0.38, 0), (4, 0.59, 0), (5, 0.0, 1)]
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], label)
        for vec_id, angle, label in angles
    ]
    table(spark, rows, LABELLED_VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert (
        collect_sorted(queries.embedding_duplicates(spark, str(tmp_path))) == expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, [], VECTOR_SCHEMA)).collect() == []
