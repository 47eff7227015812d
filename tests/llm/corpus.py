"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Two synthetic languages with distinct syllable sets.
SYLLABLES = {
    "ka": "ka ki ku to ra mi no shi wa ze".split(),
    "ör": "ör üb sch lich ung tz pf berg eit äu".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row others node bucket copies size draw spans score fingerprint place owner lines start".split()


def prose(seed: object, words: int, language: str = "ka") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame backed by JVM data, so reading it starts no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def texts(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def collect_sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_workers(plans: Iterable[str]) -> bool:
    return any(
        marker in plan
        for plan in plans
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
