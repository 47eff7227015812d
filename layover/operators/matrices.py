"""Products of dense matrices, given as vectors with a 0-based ``index`` and their ``values``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.numeric import dot

CELL_DECIMALS = 6
# Broadcast matrix B if it has at most this many values (8 MB).
MAX_BROADCAST_VALUES = 1 << 20
# Otherwise, compute the product in tiles of this many rows and columns.
VECTORS_PER_TILE = 1024


def _replicate_to_tiles(
    vectors: DataFrame,
    axis: str,
    num_blocks: int,
    other_axis: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each vector to one block of its matrix and replicate it for each block of the other."""
    return vectors.select(
        F.col("index").alias(f"{axis}_index"),
        F.col("values").alias(f"{axis}_values"),
        (F.col("index") % num_blocks).cast("int").alias(f"{axis}_band"),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            f"{other_axis}_band"
        ),
    )


def multiply(
    rows: DataFrame,
    columns: DataFrame,
    shape: tuple[int, int, int],
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Compute the cells of A (m by n) times B (n by p) from the rows of A and the columns of B.

    A missing row or column is treated as zeros. A cell is omitted only if both are missing. Each
    cell is a single dot product, so no partial sums are shuffled.
    """
    spark = rows.sparkSession
    num_rows, inner_dim, num_cols = shape
    can_broadcast = inner_dim * num_cols <= max_broadcast_values
    num_row_blocks, num_col_blocks = (
        1 if can_broadcast else max(math.ceil(size / tile_vectors), 1)
        for size in (num_rows, num_cols)
    )
    dot_product = dot(F.col("row_values"), F.col("col_values"), inner_dim)
    cell_value = F.coalesce(F.round(dot_product, CELL_DECIMALS), F.lit(0.0)).alias(
        "cell_value"
    )

    def compute_cells(left: DataFrame, right: DataFrame) -> DataFrame:
        left = _replicate_to_tiles(left, "row", num_row_blocks, "col", num_col_blocks)
        right = _replicate_to_tiles(right, "col", num_col_blocks, "row", num_row_blocks)
        tiles = left.join(
            F.broadcast(right) if can_broadcast else right, ["row_band", "col_band"]
        )
        return tiles.select("row_index", "col_index", cell_value)

    all_columns = spark.range(num_cols).toDF("index").join(columns, "index", "left")
    missing_rows = spark.range(num_rows).toDF("index").join(rows, "index", "left_anti")
    missing_rows = missing_rows.withColumn("values", F.lit(None).cast("array<double>"))
    return compute_cells(rows, all_columns).union(compute_cells(missing_rows, columns))


def gram_matrix(rows: DataFrame, num_cols: int) -> DataFrame:
    """Compute the cells of A^T A for a tall-and-skinny matrix A with ``num_cols`` columns.

    Each task sums the outer products of its own rows, so it shuffles only one small matrix.
    """
    zero_row = rows.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_cols)
    )
    entries = rows.select("values").union(zero_row)
    entries = entries.select(
        "values", F.posexplode("values").alias("row_index", "value")
    )
    sums = [
        F.sum(F.col("value") * F.col("values")[col_index])
        for col_index in range(num_cols)
    ]
    gram_rows = entries.groupBy("row_index").agg(F.array(*sums).alias("sums"))
    return gram_rows.select(
        "row_index", F.posexplode("sums").alias("col_index", "cell_value")
    )
