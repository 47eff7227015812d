"""Queries over matrices A and B in the matrix_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.jobs import loads
from layover.jobs import models as jobs
from layover.operators import matrices
from layover.plans.sql import decimals_sql, int_sql
from layover.plans.tables import table_path
from layover.sources.matrices import LEFT, get_latest_vectors
from layover.sources.text import read_numbered_lines
from layover.workspace import scratch_path

VECTOR_LENGTH = 24

VECTORS_SQL = f"""(
SELECT line_id, CASE WHEN f[1] = 'A' THEN 'A' ELSE 'B' END AS matrix_name,
    f[26]::BIGINT AS position, f[2:25]::DOUBLE[] AS v
FROM (SELECT line_id, string_split(line, ',') AS f FROM matrix_lines
      WHERE regexp_full_match(line, '[^,]*,{decimals_sql(VECTOR_LENGTH, ",")},[^,]*'))
WHERE {int_sql("f[26]")} >= 0)"""

LATEST_VECTORS_SQL = f"""(
FROM {VECTORS_SQL}
QUALIFY row_number() OVER (PARTITION BY matrix_name, position ORDER BY line_id DESC) = 1)"""


def matrix_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid matrix lines into a table with one row per cell and read it back."""
    input_path = table_path(data_dir, "matrix_lines")
    output_path = scratch_path(spark, "cells")
    return loads.matrix_cell_load(spark, input_path, output_path, VECTOR_LENGTH)


MATRIX_CELL_LOAD_SQL = f"""
SELECT line_id, matrix_name, CASE WHEN matrix_name = 'A' THEN position ELSE n END AS row_index,
    CASE WHEN matrix_name = 'A' THEN n ELSE position END AS col_index, v[n + 1] AS cell_value
FROM {VECTORS_SQL}, range({VECTOR_LENGTH}) AS places(n)"""


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product of A and B, returning one row per cell."""
    input_path = table_path(data_dir, "matrix_lines")
    output_path = scratch_path(spark, "product")
    return jobs.matrix_multiply(spark, input_path, output_path, VECTOR_LENGTH)


def _padded_matrix_sql(matrix_name: str) -> str:
    matrix_sql = f"(FROM {LATEST_VECTORS_SQL} WHERE matrix_name = '{matrix_name}')"
    return f"""(
FROM (SELECT unnest(range(max(position) + 1)) AS position FROM {matrix_sql})
LEFT JOIN {matrix_sql} USING (position))"""


MATRIX_MULTIPLY_SQL = f"""
SELECT a.position AS row_index, b.position AS col_index,
    coalesce(round(list_dot_product(a.v, b.v), 6), 0) + 0.0 AS cell_value
FROM {_padded_matrix_sql("A")} a
JOIN {_padded_matrix_sql("B")} b ON a.v IS NOT NULL OR b.v IS NOT NULL"""


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix A^T A, returning one row per cell."""
    lines = read_numbered_lines(spark, table_path(data_dir, "matrix_lines"))
    row_vectors = get_latest_vectors(lines, VECTOR_LENGTH).filter(
        F.col("matrix_name") == LEFT
    )
    return matrices.gram_matrix(row_vectors, VECTOR_LENGTH)


MATRIX_GRAM_SQL = f"""
SELECT i::INT AS row_index, j::INT AS col_index, coalesce(sum(v[i + 1] * v[j + 1]), 0) AS cell_value
FROM range({VECTOR_LENGTH}) AS r(i) JOIN range({VECTOR_LENGTH}) AS c(j) ON true
LEFT JOIN {LATEST_VECTORS_SQL} ON matrix_name = 'A' GROUP BY 1, 2"""
