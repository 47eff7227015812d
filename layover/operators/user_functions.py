"""Helpers for running user-supplied Python functions as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def register_predicate(
    spark: SparkSession, name: str, predicate: Callable[[str | None], object]
) -> None:
    """Register a string predicate as a named UDF for use in ``udf_filter`` and SQL.

    Nulls are passed as ``None``. The predicate is called once per distinct value in each batch.
    """

    @F.arrow_udf("boolean")
    def predicate_udf(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = [bool(predicate(value)) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, pa.bool_()).take(encoded.indices)

    spark.udf.register(name, predicate_udf)


def udf_filter(df: DataFrame, column: str, predicate_name: str) -> DataFrame:
    """Keep rows where ``column`` satisfies a registered predicate UDF."""
    return df.where(F.call_udf(predicate_name, F.col(column)))


def make_array_udf(
    func: Callable[[str], Iterable[object]], element_type: str = "string"
) -> Callable[[Column], Column]:
    """Wrap a function that maps a string to zero or more values as an array-valued UDF."""
    result_type = DataType.fromDDL(f"array<{element_type}>")

    @F.arrow_udf(result_type)
    def array_udf(texts: pa.Array) -> pa.Array:
        values = [
            [] if text is None else list(func(text)) for text in texts.to_pylist()
        ]
        return pa.array(values, to_arrow_type(result_type))

    return array_udf


def flat_map(
    df: DataFrame, column: str, func: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    """Emit one row per tuple returned by ``func``, replacing the string column with the ``schema`` fields."""
    structs = make_array_udf(func, f"struct<{schema}>")(F.col(column))
    return df.select(
        *[name for name in df.columns if name != column], F.inline(structs)
    )
