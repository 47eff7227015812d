"""Parse two matrices from one text input. Each line has a tag, a vector's values and its 0-based index.

Lines tagged ``A`` are rows of A. Lines with any other tag are columns of B.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.parsing import DECIMAL_PATTERN, matches, to_int
from layover.functions.strings import split_fields
from layover.operators.relational import latest_per_key

LEFT, RIGHT = "A", "B"


def validate_vectors(lines: DataFrame, length: int) -> DataFrame:
    """Add ``matrix_name``, ``index``, ``values`` and ``is_valid``, expecting ``length`` values per line."""
    line = F.col("line")
    index = to_int(F.substring_index(line, ",", -1))
    is_well_formed = matches(line, f"[^,]*(?:,{DECIMAL_PATTERN}){{{length}}}+,[^,]*")
    return lines.withColumns(
        {
            "matrix_name": F.when(line.startswith(f"{LEFT},"), LEFT).otherwise(RIGHT),
            "index": index.cast("long"),
            "values": F.slice(split_fields(line), 2, length).try_cast("array<double>"),
            "is_valid": is_well_formed & F.coalesce(index >= 0, F.lit(False)),
        }
    )


def get_latest_vectors(lines: DataFrame, length: int) -> DataFrame:
    """Return ``matrix_name``, ``index`` and ``values`` from the last valid line for each vector."""
    keys = ["matrix_name", "index"]
    vectors = (
        validate_vectors(lines, length)
        .filter("is_valid")
        .select(*keys, "line_id", "values")
    )
    return latest_per_key(vectors, keys, ["line_id"]).drop("line_id")


def explode_cells(vectors: DataFrame) -> DataFrame:
    """Explode valid vectors into one row per cell, with ``row_index``, ``col_index`` and ``cell_value``.
    Each invalid line is kept as a single row."""
    values = F.posexplode_outer(F.when(F.col("is_valid"), F.col("values")))
    is_row_vector = F.col("matrix_name") == LEFT
    index = F.col("index")
    position = F.col("position")
    return vectors.select("*", values.alias("position", "cell_value")).withColumns(
        {
            "row_index": F.when(is_row_vector, index).otherwise(position),
            "col_index": F.when(is_row_vector, position).otherwise(index),
        }
    )
