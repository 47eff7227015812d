"""Branch-and-bound search for blocks that may contain a query's nearest neighbours at any distance.

For a query far from all samples, an estimated search radius would cover most of them. Consecutive
blocks are therefore grouped into a bounding box hierarchy that each query traverses top-down. A
group with enough samples caps the search radius at the distance to its farthest corner, and groups
outside the radius are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.numeric import total
from layover.workspace import materialize

# Block ID bits per level. A group has at most 2**4 children, whose IDs differ only in those bits.
DIGIT_BITS = 4


def _build_bounding_box_levels(
    indexed_samples: DataFrame, axes: Sequence[str]
) -> list[DataFrame]:
    """Build the hierarchy bottom-up from the blocks, one DataFrame per level. Each row has a
    bounding box, a ``samples`` count and a parent ``group``, which is 0 at the top level.
    """
    used_bits = indexed_samples.agg(F.bit_or("block")).first()[0] or 0
    corners = {
        f"{side}_{axis}": F.col(axis) for side in ("low", "high") for axis in axes
    }
    nodes = indexed_samples.withColumns(
        {"group": F.col("block"), "samples": F.lit(1), **corners}
    )
    levels = []
    for shift in range(0, used_bits.bit_length(), DIGIT_BITS):
        # Block IDs are sparse. Skip unused digits, which would only duplicate a level.
        if (used_bits >> shift) % 2**DIGIT_BITS:
            boxes = nodes.groupBy(F.col("group").alias("block")).agg(
                F.sum("samples").alias("samples"),
                *[F.min(f"low_{axis}").alias(f"low_{axis}") for axis in axes],
                *[F.max(f"high_{axis}").alias(f"high_{axis}") for axis in axes],
            )
            parent_id = F.col("block").bitwiseAND(-1 << shift + DIGIT_BITS)
            nodes = materialize(boxes.withColumn("group", parent_id))
            levels.append(nodes)
    return levels


def _squared_distance_bounds(axes: Sequence[str]) -> tuple[Column, Column]:
    """Return the minimum and maximum squared distance from a point to a bounding box."""
    offsets = [
        (F.col(f"low_{x}") - F.col(x), F.col(x) - F.col(f"high_{x}")) for x in axes
    ]
    near_deltas = [F.greatest(below, above, F.lit(0.0)) for below, above in offsets]
    far_deltas = [F.least(below, above) for below, above in offsets]
    return total(delta * delta for delta in near_deltas), total(
        delta * delta for delta in far_deltas
    )


def find_candidate_blocks(
    queries: DataFrame,
    indexed_samples: DataFrame,
    axes: Sequence[str],
    count: int,
    margin: float,
) -> DataFrame:
    """Return one row per query and ``block`` that may contain one of the query's ``count`` nearest
    neighbours, or a sample whose squared distance is within ``margin`` of theirs.

    Each query needs a ``point`` ID, the axis columns and ``reach``, a squared search radius known
    to contain those samples. The radius may be infinite and is tightened in the result.
    """
    min_sq_dist, max_sq_dist = _squared_distance_bounds(axes)
    sq_radius = F.least(
        "reach", F.when(F.col("samples") >= count, max_sq_dist + margin)
    )
    candidates = queries.select(
        "point", *axes, "reach", F.lit(0).cast("long").alias("block")
    )
    for level in reversed(_build_bounding_box_levels(indexed_samples, axes)):
        children = materialize(
            candidates.withColumnRenamed("block", "group")
            .join(level, "group")
            .filter(min_sq_dist <= F.col("reach"))
            .select(
                "point",
                *axes,
                "block",
                min_sq_dist.alias("nearest"),
                sq_radius.alias("reach"),
            )
        )
        query_radii = materialize(
            children.groupBy("point").agg(F.min("reach").alias("reach"))
        )
        tightened = children.drop("reach").join(query_radii, "point")
        candidates = tightened.filter(F.col("nearest") <= F.col("reach")).drop(
            "nearest"
        )
    return candidates
