"""Jobs that parse graphs, samples and matrices into Parquet tables.

Valid rows are written to each table's rows=valid partition, and invalid lines to rows=rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.sources.adjacency import validate_adjacency, extract_edges
from layover.sources.matrices import validate_vectors, explode_cells
from layover.sources.quarantine import write_with_quarantine
from layover.sources.samples import validate_samples, read_sample_lines
from layover.sources.text import read_numbered_lines


def _write_validated(
    validated_df: DataFrame, column_names: Sequence[str], path: str
) -> DataFrame:
    columns = {name: F.col(name) for name in ("line_id", *column_names)}
    rejection_reason = F.when(F.col("line") == "", "empty").when(
        ~F.col("is_valid"), "malformed"
    )
    return write_with_quarantine(validated_df, columns, rejection_reason, path)


def adjacency_load(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Parse adjacency lists into a nodes table and a deduplicated edges table."""
    validated_df = validate_adjacency(read_numbered_lines(spark, input_path))
    nodes = _write_validated(
        validated_df,
        ["node", "hops", "neighbors", "parents", "status"],
        f"{output_path}/nodes",
    )
    extract_edges(nodes).write.parquet(f"{output_path}/edges")
    return nodes


def feature_load(
    spark: SparkSession, input_path: str, output_path: str, data_set: str | None = None
) -> DataFrame:
    """Parse training lines from the measures, traits and yields datasets into features and labels."""
    validated_df = validate_samples(read_sample_lines(spark, input_path, data_set))
    return _write_validated(
        validated_df,
        ["data_set", "numeric_features", "text_features", "label"],
        output_path,
    )


def matrix_cell_load(
    spark: SparkSession, input_path: str, output_path: str, length: int
) -> DataFrame:
    """Parse tagged matrix lines of the given vector length into one row per cell."""
    cells = explode_cells(
        validate_vectors(read_numbered_lines(spark, input_path), length)
    )
    return _write_validated(
        cells, ["matrix_name", "row_index", "col_index", "cell_value"], output_path
    )
