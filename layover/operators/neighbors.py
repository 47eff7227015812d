"""K-nearest neighbor (k-NN) search and classification using Euclidean distance.

Samples have ``line_id``, ``features`` and ``label``. They are ranked by their squared distance
rounded to eight decimals, then by ``line_id``, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.operators.proximity import (
    RANK_DECIMALS,
    TIE_MARGIN,
    find_curve_neighbors,
    find_neighbor_candidates,
)
from layover.operators.relational import top_per_group

# Maximum number of query points to broadcast. Larger query sets use a spatial join.
MAX_BROADCAST_QUERIES = 1024


def _find_nearest_in_batch(
    batch: pa.RecordBatch, query_points: np.ndarray, bounds: np.ndarray, count: int
) -> pa.RecordBatch:
    """Return each query point's nearest samples within its squared distance bound.

    ``bounds`` is tightened in place to prune later batches.
    """
    line_ids = batch["line_id"].to_numpy()
    feature_cols = (
        batch["features"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
    )
    query_indices = []
    row_indices = []
    result_sq_dists = []
    for query_index, point in enumerate(query_points):
        sq_dists = sum(
            (feature_col - value) ** 2
            for feature_col, value in zip(feature_cols, point)
        )
        nearest = np.flatnonzero(sq_dists <= bounds[query_index])
        if len(nearest) >= count:
            bounds[query_index] = (
                np.partition(sq_dists[nearest], count - 1)[count - 1] + TIE_MARGIN
            )
            nearest = nearest[sq_dists[nearest] <= bounds[query_index]]
            # Rounding happens only in Spark, so keep the first ``count`` samples per exact distance.
            nearest = nearest[np.lexsort((line_ids[nearest], sq_dists[nearest]))]
            nearest = nearest[
                np.arange(len(nearest))
                - np.searchsorted(sq_dists[nearest], sq_dists[nearest])
                < count
            ]
        query_indices += [query_index] * len(nearest)
        row_indices += nearest.tolist()
        result_sq_dists += sq_dists[nearest].tolist()
    return (
        batch.select(["line_id", "label"])
        .take(pa.array(row_indices, pa.int64()))
        .append_column("point", pa.array(query_indices, pa.int64()))
        .append_column(
            "features",
            pa.array(query_points[query_indices].tolist(), pa.list_(pa.float64())),
        )
        .append_column("squared", pa.array(result_sq_dists, pa.float64()))
    )


def _scan_candidates(
    samples: DataFrame, query_points: np.ndarray, count: int
) -> DataFrame:
    """Find candidate neighbors for a small query set in one scan, without shuffling the samples."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.full(len(query_points), np.inf)
        return (
            _find_nearest_in_batch(batch, query_points, bounds, count)
            for batch in batches
        )

    schema = (
        "line_id long, label string, point long, features array<double>, squared double"
    )
    return samples.select("line_id", "label", "features").mapInArrow(
        scan_partition, schema
    )


def _with_neighbors(
    df: DataFrame, candidates: DataFrame, count: int, join_hint: str = "merge"
) -> DataFrame:
    """Add ``neighbors``: the top ``count`` candidates for each row's features, nearest first.

    The caller supplies ``join_hint`` because Spark cannot estimate the number of neighbor lists.
    """
    sort_keys = [F.round("squared", RANK_DECIMALS), "line_id"]
    neighbor = F.struct(
        "place", "line_id", "label", F.sqrt("squared").alias("distance")
    )
    neighbor_lists = (
        top_per_group(candidates, ["point"], sort_keys, count)
        .groupBy("point")
        .agg(
            F.first("features").alias("features"),
            F.sort_array(F.collect_list(neighbor)).alias("neighbors"),
        )
    )
    return df.join(neighbor_lists.drop("point").hint(join_hint), "features")


def knn_join(
    samples: DataFrame,
    queries: DataFrame,
    dimensions: int,
    count: int,
    max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Add each query's ``count`` nearest samples as ``neighbors``. Return no rows if ``samples`` is empty."""
    query_rows = queries.select("features").distinct().take(max_broadcast_queries + 1)
    if 0 < len(query_rows) <= max_broadcast_queries:
        candidates = _scan_candidates(
            samples, np.array([row.features for row in query_rows]), count
        )
        return _with_neighbors(queries, candidates, count, "broadcast")
    return _with_neighbors(
        queries, find_neighbor_candidates(samples, queries, dimensions, count), count
    )


def knn_self_join(
    samples: DataFrame, dimensions: int, count: int, slack: float = 1.0
) -> DataFrame:
    """Add each sample's ``count`` nearest samples, excluding itself, as ``neighbors``.

    ``slack`` is the approximation factor. Values above 1 speed up the search, and each neighbor is
    at most ``slack`` times as far away as the exact neighbor of the same rank.
    """
    candidates = find_neighbor_candidates(samples, None, dimensions, count + 1, slack)
    neighbors_without_self = F.filter(
        "neighbors", lambda neighbor: neighbor["line_id"] != F.col("line_id")
    )
    return _with_neighbors(samples, candidates, count + 1).withColumn(
        "neighbors", F.slice(neighbors_without_self, 1, count)
    )


def majority_label() -> Column:
    """Return the most frequent label among ``neighbors``, breaking ties by the smallest label."""
    labels = F.col("neighbors.label")

    def build_sort_key(label: Column) -> Column:
        mismatch_count = F.size(F.array_remove(labels, label))
        return F.struct(mismatch_count.alias("against"), label.alias("label"))

    return F.array_min(F.transform(labels, build_sort_key))["label"]


def knn_classify(
    samples: DataFrame, queries: DataFrame, dimensions: int, count: int = 3
) -> DataFrame:
    """Predict each query's ``label`` by majority vote, adding its neighbor IDs and nearest distance."""
    return knn_join(samples, queries, dimensions, count).select(
        *queries.columns,
        majority_label().alias("label"),
        F.col("neighbors.line_id").alias("neighbor_ids"),
        F.col("neighbors")[0]["distance"].alias("nearest_distance"),
    )


def leave_one_out(samples: DataFrame, dimensions: int, count: int = 3) -> DataFrame:
    """Compute the confusion matrix for leave-one-out cross-validation of the k-NN classifier."""
    neighbor_lists = knn_self_join(samples, dimensions, count).filter(
        F.size("neighbors") > 0
    )
    predictions = neighbor_lists.select(
        F.col("label").alias("actual_label"), majority_label().alias("predicted_label")
    )
    return predictions.groupBy(*predictions.columns).agg(
        F.count("*").alias("sample_count")
    )


def _explode_ranked_neighbors(df: DataFrame, sorted_neighbors: Column) -> DataFrame:
    return df.select(
        "line_id", F.posexplode(sorted_neighbors).alias("position", "neighbor")
    ).select(
        "line_id",
        (F.col("position") + 1).alias("place"),
        F.col("neighbor.line_id").alias("neighbor_id"),
        "neighbor.distance",
    )


def neighbor_graph(
    samples: DataFrame, dimensions: int, count: int, slack: float
) -> DataFrame:
    """Build the k-NN graph: one row per sample and neighbor, with the 1-based rank in ``place``."""
    # Neighbors that tie after rounding are ordered by their unrounded distances.
    sorted_neighbors = F.sort_array(
        F.arrays_zip(F.col("neighbors.distance"), F.col("neighbors.line_id"))
    )
    return _explode_ranked_neighbors(
        knn_self_join(samples, dimensions, count, slack), sorted_neighbors
    )


def approx_neighbor_graph(
    samples: DataFrame, dimensions: int, count: int, num_curves: int = 3
) -> DataFrame:
    """Approximate ``neighbor_graph`` with a few sorts and no join. Recall is high, but no individual
    neighbor is guaranteed to be exact. A larger ``num_curves``, preferably odd, improves recall.
    """
    candidates = find_curve_neighbors(samples, dimensions, count, num_curves)
    merged = candidates.groupBy("line_id").agg(
        F.flatten(F.collect_list("neighbors")).alias("neighbors")
    )
    return _explode_ranked_neighbors(
        merged, F.slice(F.sort_array(F.array_distinct("neighbors")), 1, count)
    )
