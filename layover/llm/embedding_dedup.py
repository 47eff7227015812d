"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying cosine similarity.

Identical vectors are deduplicated before the search. Filter bucket sizes are computed without the
vectors, so vectors are shuffled only to buckets with more than one member. Large buckets are split
into tiles. Each tile verifies its candidate pairs with one matrix multiplication and emits link
counts and star-graph edges instead of the pairs themselves.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import to_dense_matrix, find_group_boundaries, rebatch_by_group
from layover.llm.cap_filters import CapFilters, normalise_rows
from layover.llm.components import (
    label_components,
    contract_to_stars,
    with_component_id,
)
from layover.llm.tables import checkpoint_to_storage
from layover.workspace import shuffle_partitions

VECTORS_PER_BATCH = 1024
# Deduplication key: two hashes that together identify a (label, vector) pair.
CONTENT_KEY = ["content", "check"]
TILE_KEY = ["scope", "filter", "low_band", "high_band"]


def _assign_shared_filters(
    points: DataFrame, filters: CapFilters, tile_vectors: int
) -> DataFrame:
    """Collect into ``shared`` the filters each point shares with other points, with their band counts."""

    def assign_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), VECTORS_PER_BATCH):
                chunk = batch.slice(offset, VECTORS_PER_BATCH)
                row_indices, filter_ids = filters.passed(
                    normalise_rows(
                        to_dense_matrix(chunk["vector"], np.float64, filters.dimensions)
                    )
                )
                yield chunk.select(["node", "scope"]).take(row_indices).append_column(
                    "filter", pa.array(filter_ids)
                )

    assignments = checkpoint_to_storage(
        points.select("node", "scope", "vector").mapInArrow(
            assign_filters, "node long, scope long, filter long"
        )
    )
    bucket_sizes = (
        assignments.groupBy("scope", "filter").count().filter(F.col("count") > 1)
    )
    band_counts = checkpoint_to_storage(
        bucket_sizes.select(
            "scope", "filter", F.ceil(F.col("count") / tile_vectors).alias("bands")
        )
    )
    shared_filters = F.collect_list(F.struct("filter", "bands")).alias("shared")
    return (
        assignments.join(band_counts, ["scope", "filter"])
        .groupBy("node")
        .agg(shared_filters)
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    filters: np.ndarray,
    filter_id: int,
    split: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a tile that meet ``min_cosine`` and share no filter id below ``filter_id``.

    This ensures each pair is counted in exactly one tile. If the tile has two bands, the second
    starts at ``split`` and only cross-band pairs are returned. ``filters`` holds each row's filter
    ids, padded with zeros.
    """
    left, right = np.nonzero(
        unit_vectors[: split or None] @ unit_vectors[split:].T >= min_cosine
    )
    right = right + split
    left, right = left[left < right], right[left < right]
    if not len(left):
        return left, right
    is_paired = np.zeros(len(unit_vectors), bool)
    is_paired[left] = is_paired[right] = True
    filters = filters[is_paired]
    compact_index = np.cumsum(is_paired) - 1
    is_earlier = (filters > 0) & (filters < filter_id)
    earlier_filters, columns = np.unique(filters[is_earlier], return_inverse=True)
    membership = np.zeros((len(filters), len(earlier_filters)), np.float32)
    membership[np.nonzero(is_earlier)[0], columns] = 1
    is_new_pair = (membership @ membership.T)[
        compact_index[left], compact_index[right]
    ] == 0
    return left[is_new_pair], right[is_new_pair]


def _verify_candidates(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs, emitting partial ``links`` counts and the smallest connected ``target`` seen per ``node``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE_KEY):
            nodes, copies, filter_ids, band, low_band, high_band = (
                batch[name].to_numpy()
                for name in [
                    "node",
                    "copies",
                    "filter",
                    "band",
                    "low_band",
                    "high_band",
                ]
            )
            unit_vectors = normalise_rows(to_dense_matrix(batch["vector"], np.float64))
            filters = to_dense_matrix(batch["filters"], np.int64)
            link_counts = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for start, stop in itertools.pairwise(
                find_group_boundaries(batch, TILE_KEY).tolist()
            ):
                tile, split = slice(start, stop), 0
                if low_band[start] < high_band[start]:
                    split = int(np.searchsorted(band[tile], high_band[start]))
                    if split in (0, stop - start):
                        continue
                left, right = _find_similar_pairs(
                    unit_vectors[tile],
                    filters[tile],
                    filter_ids[start],
                    split,
                    min_cosine,
                )
                if len(left):
                    np.add.at(link_counts[tile], left, copies[tile][right])
                    np.add.at(link_counts[tile], right, copies[tile][left])
                    roots[tile] = start + label_components(stop - start, left, right)
            linked_rows = np.flatnonzero(link_counts)
            counts_by_node = pa.table(
                {"node": nodes[linked_rows], "links": link_counts[linked_rows]}
            ).group_by("node", use_threads=False)
            for sums in counts_by_node.aggregate([("links", "sum")]).to_batches():
                yield pa.record_batch(
                    {
                        "node": sums["node"],
                        "target": sums["node"],
                        "links": sums["links_sum"],
                    }
                )
            star_edges = contract_to_stars(
                nodes[linked_rows], nodes[roots[linked_rows]]
            )
            yield star_edges.append_column(
                "links", pa.array(np.zeros(len(star_edges), np.int64))
            )

    partitioned_tiles = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY, "band")
    return partitioned_tiles.mapInArrow(verify, "node long, target long, links long")


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-4,
    tile_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by linking pairs whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``). Similarity is computed in double precision, and pairs below the
    threshold are never linked. The false negative rate is about ``miss_rate`` at the threshold and
    lower for more similar pairs. If ``within`` is set, only rows with the same non-null value in
    that column are compared.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never
    linked. Rows with a null id are never linked and have ``kept`` set to false. Vectors of different
    dimensions are not compared. Duplicate rows are linked to each other, and each produces an output
    row. Other columns are ignored. Empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite
        & F.exists("embedding", lambda x: x != 0)
        & label.isNotNull()
        & F.col("vec_id").isNotNull()
    )
    # Key invalid rows by their id so they do not form a hot key and skew the join.
    content_hash = F.when(is_valid, F.xxhash64(label, "embedding")).otherwise(
        F.xxhash64("vec_id")
    )
    keyed_vectors = vectors.select(
        "vec_id",
        content_hash.alias("content"),
        F.when(is_valid, F.hash(label, "embedding")).alias("check"),
        F.xxhash64(label, F.size("embedding")).alias("scope"),
        F.col("embedding").alias("vector"),
    )
    distinct_vectors = keyed_vectors.filter(F.col("check").isNotNull()).groupBy(
        *CONTENT_KEY, "scope"
    )
    distinct_vectors = distinct_vectors.agg(
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    points = checkpoint_to_storage(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    num_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    filters = CapFilters(num_points, dimensions or 0, min_cosine, miss_rate, seed)

    band = F.pmod(F.xxhash64("content", "filter"), "bands")
    other_band = F.col("other")
    tiles = (
        points.join(_assign_shared_filters(points, filters, tile_vectors), "node")
        .select("*", F.col("shared.filter").alias("filters"), F.inline("shared"))
        .select(
            "*",
            band.alias("band"),
            F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("other"),
        )
        .withColumns(
            {
                "low_band": F.least("band", other_band),
                "high_band": F.greatest("band", other_band),
            }
        )
        .select(*TILE_KEY, "band", "node", "copies", "vector", "filters")
    )
    tile_results = checkpoint_to_storage(_verify_candidates(tiles, min_cosine))

    edges = tile_results.filter(F.col("target") < F.col("node")).select(
        "node", "target"
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(
        points.drop("vector", "scope").join(link_counts, "node", "left"), edges
    )
    component_id = F.coalesce("component_id", "vec_id")
    return keyed_vectors.join(components, CONTENT_KEY, "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
