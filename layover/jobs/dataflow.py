"""Generic relational jobs over Parquet tables or CSV files.

CSV inputs take their schema from a layout such as ``a:int,b:string``. Tables do not need one.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.functions.parsing import NULL_MARKER
from layover.functions.strings import joined
from layover.operators import relational
from layover.operators.user_functions import register_predicate, udf_filter
from layover.schemas import parse_schema
from layover.sources.delimited import read_item_values, read_relation, write_delimited
from layover.sources.tables import is_table, open_table
from layover.sources.text import write_report
from layover.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class JoinCount:
    """Join-and-count configuration: inputs, join keys, left-side grouping column and output path."""

    left: str
    right: str
    output: str
    category: str = "b"
    left_key: str = "a"
    right_key: str = "f"
    left_layout: str = "a:int,b:string,c:int"
    right_layout: str = "d:int,e:string,f:int"

    def read_left(self, spark: SparkSession) -> DataFrame:
        return read_relation(spark, self.left, parse_schema(self.left_layout))

    def run(self, left_df: DataFrame) -> DataFrame:
        """Join the filtered left relation to the right and write tab-separated counts per category."""
        right_df = read_relation(
            left_df.sparkSession, self.right, parse_schema(self.right_layout)
        )
        counts = relational.join_count(
            left_df, right_df, self.category, self.left_key, self.right_key
        )
        counts = checkpoint_eagerly(counts)
        write_delimited(counts, self.output, "\t")
        return counts


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    malformed = [pair for pair in pairs if "=" not in pair]
    if malformed:
        raise ValueError(f"expected name=value, not {malformed[0]!r}")
    return dict(pair.split("=", 1) for pair in pairs)


def filter_join_count(
    spark: SparkSession, config: JoinCount, values: Sequence[str] = ("A", "B")
) -> DataFrame:
    """Filter the left relation by category, join it to the right and count the rows per category."""
    return config.run(
        relational.filter_in(config.read_left(spark), config.category, values)
    )


def parameterized_join_count(
    spark: SparkSession, parameters: Sequence[str]
) -> DataFrame:
    """Run filter-join-count from name=value parameters; left, right and output are required.

    Separate multiple filter values with commas, as in values=A,B.
    """
    kwargs = _parse_key_value_pairs(parameters)
    options = {"values": kwargs.pop("values").split(",")} if "values" in kwargs else {}
    try:
        inspect.signature(JoinCount).bind(**kwargs)
    except TypeError as error:
        valid_names = ", ".join(field.name for field in fields(JoinCount))
        raise ValueError(
            f"{error}; the parameters are {valid_names} and values"
        ) from None
    return filter_join_count(spark, JoinCount(**kwargs), **options)


def macro_join_count(
    spark: SparkSession, config: JoinCount, criterion: str
) -> DataFrame:
    """Join and count the rows of the left relation whose category equals the given criterion."""
    filter_by_category = relational.relation_macro(
        config.read_left(spark), config.category
    )
    return config.run(filter_by_category(criterion))


def custom_filter_join_count(
    spark: SparkSession,
    config: JoinCount,
    predicate: Callable[[str | None], object],
    predicate_name: str = "keeps_category",
) -> DataFrame:
    """Register a predicate as a named UDF, filter categories with it, then join and count."""
    register_predicate(spark, predicate_name, predicate)
    return config.run(
        udf_filter(config.read_left(spark), config.category, predicate_name)
    )


def split_by_predicates(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    branches: Sequence[str],
    otherwise: str = "other",
    columns: Sequence[str] = (),
    layout: str = "",
) -> DataFrame:
    """Split a relation into one output partition per branch, each given as name=condition in SQL.

    A row is written to every branch it matches, or to the fallback branch if it matches none.
    """
    df = read_relation(spark, input_path, parse_schema(layout))
    conditions = {
        name: F.expr(condition)
        for name, condition in _parse_key_value_pairs(branches).items()
    }
    routed_df = relational.split_by_predicates(df, conditions, otherwise)
    routed_df = routed_df.select(*(columns or df.columns), "branch")
    routed_df.write.partitionBy("branch").parquet(output_path)
    written_partitions = {
        unquote(name) for name in StorageDirectory(spark, output_path).find("branch=*")
    }
    # Spark does not write empty partitions, but downstream readers expect a table for every branch.
    for name in {*conditions, otherwise}:
        if f"branch={name}" not in written_partitions:
            routed_df.drop("branch").limit(0).write.parquet(
                f"{output_path}/branch={quote(name, '')}"
            )
    return spark.read.schema(routed_df.schema).parquet(output_path)


def union_distinct(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    output_path: str,
    layout: str = "",
    first_filter: str = "true",
    second_filter: str = "true",
) -> None:
    """Union two relations, each filtered by a SQL condition, and write the deduplicated rows.

    The output is comma-separated, with NA for null. Empty fields in input files are also read as null.
    """
    first_df, second_df = (
        read_relation(spark, path, parse_schema(layout), NULL_MARKER).filter(condition)
        for path, condition in (
            (first_path, first_filter),
            (second_path, second_filter),
        )
    )
    write_delimited(relational.union_all(first_df, second_df).distinct(), output_path)


def any_match(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    condition: str,
    keys: Sequence[str],
    layout: str = "",
) -> DataFrame:
    """Write each group's keys, its row count and whether any row matches a SQL condition.

    The condition may call a registered predicate UDF. The output is tab-separated.
    """
    df = read_relation(spark, input_path, parse_schema(layout), NULL_MARKER)
    flags = checkpoint_eagerly(
        relational.any_match(df, keys, F.expr(condition), row_count=F.count("*"))
    )
    write_delimited(flags, output_path, "\t")
    return flags


def top_n_by_sum(
    spark: SparkSession,
    count: int,
    input_path: str,
    output_path: str,
    item: str = "item",
    value: str = "value",
) -> DataFrame:
    """Write the top N items by summed value, reading from item,value lines or a table's columns."""
    if is_table(spark, input_path):
        df = open_table(spark, input_path)
    else:
        df = read_item_values(spark, input_path).toDF(item, value)
    top_items = relational.top_n_by_sum(df, item, value, count)
    return write_report(top_items, joined([item, "total"]), output_path, order="place")
