"""An exact k-nearest-neighbor join that compares each point only with nearby samples.

1. Duplicate points are capped at the number of neighbors requested, so they cannot cause skew.
2. Points are sorted along a Z-order curve and split into small blocks. A point's neighbors on the
   curve give a search radius guaranteed to contain its nearest samples (Zhang, Li and Jestes,
   "Efficient parallel kNN joins for large data in MapReduce", 2012).
3. Each point is joined to the blocks within its search radius. Samples look these up in a grid
   index with a similar cell size; grids are built only for the few most common sizes. The remaining
   samples and all probes (query points) may be outliers, so their radii are tightened as described
   in ``block_search``.

Within this module, features are stored in the columns ``x0``, ``x1`` and so on.

The joins are hinted as sort-merge joins. Spark estimates the size of the grid cells and candidate
blocks from the compressed input, and would otherwise collect them on the driver for a broadcast.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.numeric import total
from layover.operators.block_search import find_candidate_blocks
from layover.operators.ordering import sort_by_range
from layover.operators.relational import top_per_group
from layover.workspace import checkpoint_eagerly, shuffle_partitions

RANK_DECIMALS = 8
# Squared distances within this margin may tie after rounding.
TIE_MARGIN = 2 * 10**-RANK_DECIMALS
SAMPLES_PER_BLOCK = 16
CURVE_NEIGHBORS = 128
# Flush threshold for the rows a task buffers when a curve segment has many probes and few samples.
MAX_SEGMENT_ROWS = 1 << 17
# The grid covers the four features with the largest ranges, at 45 bits each.
GRID_AXES, GRID_BITS = 4, 45
# Each grid indexes every sample again. Above the coarsest level, one cell may hold most samples.
MOST_GRIDS, COARSEST_LEVEL = 3, GRID_BITS - 3


@dataclass(frozen=True)
class _Grid:
    """Quantizes points to integer coordinates. A cell at level n is 2**n units wide."""

    origins: dict[str, float]
    scale: float

    @classmethod
    def around(cls, points: DataFrame, axes: Sequence[str]) -> _Grid:
        mins, maxes = points.agg(
            F.struct(
                *[F.coalesce(F.min(axis), F.lit(0.0)).alias(axis) for axis in axes]
            ),
            F.struct(
                *[F.coalesce(F.max(axis), F.lit(0.0)).alias(axis) for axis in axes]
            ),
        ).first()
        widths = {axis: maxes[axis] - mins[axis] for axis in axes}
        widest_axes = sorted(axes, key=widths.get, reverse=True)[:GRID_AXES]
        scale = (2**GRID_BITS - 1) / max(*widths.values(), TIE_MARGIN)
        return cls({axis: mins[axis] for axis in widest_axes}, scale)

    def shifted(self, fraction: float) -> _Grid:
        """Return a grid twice as wide, with its origin lowered by ``fraction`` of the current width."""
        shift = fraction * 2**GRID_BITS / self.scale
        return _Grid(
            {axis: origin - shift for axis, origin in self.origins.items()},
            self.scale / 2,
        )

    def cell(self, offset: Column | float = 0.0) -> list[Column]:
        """Return the cell coordinates of a point plus ``offset``, at the row's ``level``."""
        low, high = F.lit(0.0), F.lit(2.0**GRID_BITS - 1)
        scaled = [
            (F.col(axis) + offset - origin) * self.scale
            for axis, origin in self.origins.items()
        ]
        coords = [F.floor(F.least(F.greatest(value, low), high)) for value in scaled]
        return [
            F.call_function("shiftright", coord, F.col("level")) for coord in coords
        ]

    def level_for(self, radius: Column) -> Column:
        """Return the finest level at which a ball of ``radius`` overlaps about two cells per axis."""
        bits = F.log2(F.greatest(2 * radius * self.scale, F.lit(1.0)))
        return F.ceil(F.least(bits, F.lit(float(GRID_BITS)))).cast("int")

    def curve_position(self) -> Column:
        """Return a point's Z-order key: its coordinate bits interleaved, most significant first."""

        @F.arrow_udf("binary")
        def interleave_bits(*columns: pa.Array) -> pa.Array:
            coords = (
                np.column_stack(columns) - list(self.origins.values())
            ) * self.scale
            bits = np.unpackbits(
                coords.astype(">u8")[:, :, None].view(np.uint8), axis=2
            )
            keys = np.packbits(
                bits[:, :, -GRID_BITS:].swapaxes(1, 2).reshape(len(bits), -1), axis=1
            )
            return pa.array(map(bytes, keys), pa.binary())

        return interleave_bits(*self.origins)


def _build_points(
    samples: DataFrame, probes: DataFrame | None, axes: list[str], count: int
) -> DataFrame:
    """Return the first ``count`` samples per location, and one ``is_asked`` row per distinct query point."""
    # Adding zero normalizes -0.0 to 0.0.
    feature_cols = [
        (F.col("features")[index] + 0.0).alias(axis) for index, axis in enumerate(axes)
    ]
    capped_samples = top_per_group(
        samples.select(*feature_cols, "line_id", "label"), axes, ["line_id"], count
    )
    if probes is None:
        return capped_samples.withColumn("is_asked", F.col("place") == 1).drop("place")
    queries = (
        probes.select(*feature_cols).distinct().withColumn("is_asked", F.lit(True))
    )
    return capped_samples.drop("place").unionByName(queries, allowMissingColumns=True)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Merge batches with fewer than ``count`` samples into adjacent ones, flushing at ``MAX_SEGMENT_ROWS``."""
    buffer, buffered_samples = [], 0
    for batch in batches:
        num_samples = len(batch) - batch["line_id"].null_count
        if (
            min(buffered_samples, num_samples) >= count
            or sum(map(len, buffer)) >= MAX_SEGMENT_ROWS
        ):
            yield pa.concat_batches(buffer)
            buffer, buffered_samples = [], 0
        buffer.append(batch)
        buffered_samples += num_samples
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_search_radii(
    segment: pa.RecordBatch, axes: Sequence[str], count: int
) -> pa.RecordBatch:
    """Add each point's ``block``, the squared radius (``reach``) covering the ``count`` nearest samples
    in its curve window, and their blocks (``own_blocks``). With too few samples, the radius is infinite.
    """
    is_sample = segment["line_id"].is_valid().to_numpy(zero_copy_only=False)
    ranks = np.cumsum(is_sample) - is_sample
    first_block = segment["point"][0].as_py()
    window_size = min(max(CURVE_NEIGHBORS, count), is_sample.sum())
    neighbor_blocks = [[]] * len(segment)
    sq_radii = np.full(len(segment), np.inf)
    if window_size >= count:
        starts = np.clip(ranks - window_size // 2, 0, is_sample.sum() - window_size)
        sq_dists = np.zeros((len(segment), window_size))
        for values in (segment[axis].to_numpy() for axis in axes):
            windows = np.lib.stride_tricks.sliding_window_view(
                values[is_sample], window_size
            )[starts]
            sq_dists += (windows - values[:, None]) ** 2
        nearest = np.argpartition(sq_dists, count - 1)[:, :count]
        sq_radii = (
            np.take_along_axis(sq_dists, nearest, axis=1).max(axis=1) + TIE_MARGIN
        )
        neighbor_blocks = (
            first_block + (starts[:, None] + nearest) // SAMPLES_PER_BLOCK
        ).tolist()
    return (
        segment.append_column(
            "block", pa.array(first_block + ranks // SAMPLES_PER_BLOCK)
        )
        .append_column("own_blocks", pa.array(neighbor_blocks, pa.list_(pa.int64())))
        .append_column("reach", pa.array(sq_radii))
    )


def _index_along_curve(
    points: DataFrame, grid: _Grid, axes: Sequence[str], count: int
) -> DataFrame:
    keyed = points.withColumn("position", grid.curve_position())
    ordered = sort_by_range(keyed, ["position", *axes]).drop("position")
    indexed = ordered.withColumn("point", F.monotonically_increasing_id())
    return indexed.mapInArrow(
        lambda batches: (
            _compute_search_radii(segment, axes, count)
            for segment in _coalesce_batches(batches, count)
        ),
        f"{indexed.schema.toNullable().toDDL()}, block long, own_blocks array<long>, reach double",
    )


def _build_block_index(
    indexed_samples: DataFrame, grid: _Grid, levels: list[int]
) -> DataFrame:
    """Map each cell at the given levels to the blocks with samples in it and their bounding boxes."""
    exploded = indexed_samples.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    return exploded.groupBy(
        F.xxhash64("level", *grid.cell()).alias("cell"), "block"
    ).agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in grid.origins],
        *[F.max(axis).alias(f"high_{axis}") for axis in grid.origins],
    )


def _find_blocks_to_scan(
    queries: DataFrame,
    indexed_samples: DataFrame,
    grid: _Grid,
    axes: Sequence[str],
    count: int,
    slack: float,
) -> DataFrame:
    """Return the blocks to scan for each query point. Blocks found by grid lookup include their ``cell``."""
    query_cols = [name for name in queries.columns if name != "own_blocks"]
    # Pad the radius slightly so that rounding errors cannot shrink it.
    radius = F.sqrt("reach") * (1 + 1e-9) / slack
    regions = queries.withColumns({"radius": radius, "level": grid.level_for(radius)})
    level_counts = dict(regions.groupBy("level").count().collect())
    ranked_levels = sorted(
        level_counts, key=lambda level: (-level_counts[level], level)
    )
    levels = [level for level in ranked_levels if level <= COARSEST_LEVEL][:MOST_GRIDS]
    # A grid also handles search regions slightly smaller or larger than its cells.
    level_mapping = {
        level - offset: level for offset in (-1, 2, 1, 0) for level in levels
    }
    level_lookup = F.lit(
        [level_mapping.get(level) for level in range(GRID_BITS + 1)]
    ).cast("array<int>")
    regions = regions.withColumn("level", level_lookup[F.col("level")])
    regions, fallback_queries = regions.dropna(subset="level"), regions.filter(
        F.col("level").isNull()
    )
    blocks = regions.select(
        *query_cols, F.explode(F.array_distinct("own_blocks")).alias("block")
    )
    if level_counts.keys() - level_mapping.keys():
        blocks = blocks.unionByName(
            find_candidate_blocks(
                fallback_queries, indexed_samples, axes, count, TIE_MARGIN
            )
        )

    radius = F.col("radius")
    cell_cols = [f"cell_{axis}" for axis in grid.origins]
    for name, low, high in zip(cell_cols, grid.cell(-radius), grid.cell(radius)):
        regions = regions.withColumn(
            name, F.explode(F.sequence(low, high, F.lit(1).cast("long")))
        )
    bbox_dists = [
        F.greatest(
            F.col(f"low_{x}") - F.col(x), F.col(x) - F.col(f"high_{x}"), F.lit(0.0)
        )
        for x in grid.origins
    ]
    grid_blocks = (
        regions.withColumn("cell", F.xxhash64("level", *cell_cols))
        .join(_build_block_index(indexed_samples, grid, levels).hint("merge"), "cell")
        .filter(total(dist * dist for dist in bbox_dists) <= radius * radius)
        .filter(~F.array_contains("own_blocks", F.col("block")))
        .select(*query_cols, "block", "level", "cell")
    )
    return grid_blocks.unionByName(blocks, allowMissingColumns=True)


def find_neighbor_candidates(
    samples: DataFrame,
    probes: DataFrame | None,
    dimensions: int,
    count: int,
    slack: float = 1.0,
) -> DataFrame:
    """Return a superset of the ``count`` nearest samples for each distinct probe, or for each
    distinct sample if ``probes`` is None.

    Each row has the query ``features``, their ``point`` ID, and a sample's ``line_id``, ``label``
    and ``squared`` distance. A ``slack`` above 1 makes the self-join approximate: it prunes blocks
    that cannot improve a distance by that factor.
    """
    if slack < 1:
        raise ValueError("the slack must be at least 1")
    axes = [f"x{index}" for index in range(dimensions)]
    points = checkpoint_eagerly(_build_points(samples, probes, axes, count))
    grid = _Grid.around(points, axes)
    points = checkpoint_eagerly(_index_along_curve(points, grid, axes, count))
    queries = points.filter("is_asked").select("point", *axes, "own_blocks", "reach")
    indexed_samples = points.dropna(subset="line_id").select(
        "block", *axes, "line_id", "label"
    )

    query_aliases = {axis: f"probed_{axis}" for axis in axes}
    differences = [F.col(axis) - F.col(query_aliases[axis]) for axis in axes]
    sq_dist = total(difference * difference for difference in differences)
    is_candidate = sq_dist <= F.col("reach")
    if probes is None:
        blocks = _find_blocks_to_scan(
            queries, indexed_samples, grid, axes, count, slack
        )
        # A block is joined once per cell, so keep only that cell's samples to avoid duplicates.
        is_candidate &= F.col("cell").isNull() | (
            F.col("cell") == F.xxhash64("level", *grid.cell())
        )
    else:
        blocks = find_candidate_blocks(
            queries, indexed_samples, axes, count, TIE_MARGIN
        )
    pairs = (
        blocks.withColumnsRenamed(query_aliases)
        .join(indexed_samples.hint("merge"), "block")
        .filter(is_candidate)
    )
    features = F.array(*query_aliases.values()).alias("features")
    return pairs.select("point", features, "line_id", "label", sq_dist.alias("squared"))


def _find_segment_neighbors(
    segment: pa.RecordBatch, axes: Sequence[str], count: int
) -> pa.RecordBatch:
    """Find up to ``count`` nearest neighbors per sample, using a sliding window over a curve segment."""
    ids = segment["line_id"].to_numpy()
    row_indices = np.arange(len(segment))
    window_size = min(max(CURVE_NEIGHBORS // 2, count + 1), len(segment))
    starts = np.clip(row_indices - window_size // 2, 0, len(segment) - window_size)
    sq_dists = np.zeros((len(segment), window_size))
    for values in (segment[axis].to_numpy() for axis in axes):
        sq_dists += (
            np.lib.stride_tricks.sliding_window_view(values, window_size)[starts]
            - values[:, None]
        ) ** 2
    sq_dists[row_indices, row_indices - starts] = np.inf
    count = min(count, window_size - 1)
    nearest = np.argpartition(sq_dists, count)[:, :count]
    fields = [
        np.sqrt(np.take_along_axis(sq_dists, nearest, axis=1)),
        ids[starts[:, None] + nearest],
    ]
    neighbors = pa.StructArray.from_arrays(
        [field.ravel() for field in fields], ["distance", "line_id"]
    )
    neighbor_lists = pa.ListArray.from_arrays(
        count * np.arange(len(segment) + 1), neighbors
    )
    return pa.record_batch({"line_id": ids, "neighbors": neighbor_lists})


def find_curve_neighbors(
    samples: DataFrame, dimensions: int, count: int, num_curves: int
) -> DataFrame:
    """Return one row per sample and curve, with its ``line_id`` and approximate nearest ``neighbors``.

    Each Z-order curve uses a shifted grid, so nearby points that are far apart on one curve can be
    close on another (Liao, Lopez and Leutenegger, 2001).
    """
    axes = [f"x{index}" for index in range(dimensions)]
    feature_cols = [
        F.col("features")[index].alias(axis) for index, axis in enumerate(axes)
    ]
    points = checkpoint_eagerly(samples.select("line_id", *feature_cols))
    grid = _Grid.around(points, axes)
    # Keep range partitions large enough for every sample to find its neighbors within one.
    num_partitions = max(
        1,
        min(shuffle_partitions(samples.sparkSession), points.count() // (1000 * count)),
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_segment_neighbors(segment, axes, count)
            for segment in _coalesce_batches(batches, count + 1)
        )

    def search_curve(curve_index: int) -> DataFrame:
        keyed = points.withColumn(
            "position", grid.shifted(curve_index / num_curves).curve_position()
        )
        sort_cols = ["position", *axes, "line_id"]
        ordered = (
            keyed.repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("position")
        )
        return ordered.mapInArrow(
            search_partition,
            "line_id long, neighbors array<struct<distance double, line_id long>>",
        )

    return functools.reduce(DataFrame.union, map(search_curve, range(num_curves)))
