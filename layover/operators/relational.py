"""Generic DataFrame filters, joins, splits, unions and rankings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets for counting keys; enough to detect heavy skew.
KEY_SLOTS = 4096
# Target rows per range partition; a task can sort this many wide rows in memory.
RANGE_ROWS = 250_000


def filter_in(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``. Nulls never match."""
    return df.filter(F.col(column).isin(list(values)))


def relation_macro(df: DataFrame, column: str) -> Callable[[object], DataFrame]:
    """Return a function that filters ``df`` to rows where ``column`` equals a given value."""
    return lambda value: filter_in(df, column, [value])


def inner_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Inner join on differently named join keys, keeping all columns from both sides."""
    return left.join(right, left[left_key] == right[right_key])


def join_count(
    left: DataFrame, right: DataFrame, category: str, left_key: str, right_key: str
) -> DataFrame:
    """Count inner join rows per left-side category without materializing the full join.

    Both sides are pre-aggregated by join key, so a key skewed on both costs one multiplication.
    """
    left_grouped = left.groupBy(
        F.col(category).alias("category"), F.col(left_key).alias("left_key")
    )
    right_grouped = right.groupBy(F.col(right_key).alias("right_key"))
    joined = inner_join(
        left_grouped.agg(F.count("*").alias("left_rows")),
        right_grouped.agg(F.count("*").alias("right_rows")),
        "left_key",
        "right_key",
    )
    pair_count = F.sum(F.col("left_rows") * F.col("right_rows"))
    return joined.groupBy("category").agg(pair_count.alias("pair_count"))


def split_by_predicates(
    df: DataFrame, conditions: Mapping[str, Column], otherwise: str
) -> DataFrame:
    """Add a ``branch`` column, emitting each row once per matching condition.

    Rows for which every condition is false or null go to the ``otherwise`` branch.
    """
    matches = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    exploded = df.withColumn("branch", F.explode_outer(matches))
    return exploded.withColumn("branch", F.coalesce("branch", F.lit(otherwise)))


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by column position, keeping duplicates."""
    return first.union(second)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``copies``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def any_match(
    df: DataFrame, keys: Sequence[str], predicate: Column, **aggregates: Column
) -> DataFrame:
    """Return each group's ``aggregates`` and whether any row matches. A null predicate counts as false."""
    is_match = F.coalesce(predicate, F.lit(False))
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return df.groupBy(*keys).agg(*agg_exprs, F.bool_or(is_match).alias("has_match"))


def digest(df: DataFrame) -> str:
    """Return an order-independent fingerprint (row count and checksum) for change detection."""
    count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"{count}:{checksum}"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order``, with optional ``aggregates`` over all the key's rows.

    Using an aggregation lets Spark reduce skewed keys map-side before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )


def latest_per_key_sorted(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, range-partitioned and sorted by key.

    Deduplication and sorting share one shuffle. Keys that would skew a partition are deduplicated first.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    if skewed_buckets := [
        index
        for index, size in bucket_sizes.items()
        if size > row_count / KEY_SLOTS + RANGE_ROWS
    ]:
        deduplicated = latest_per_key(
            df.filter(bucket.isin(skewed_buckets)), keys, order
        )
        df = df.filter(~bucket.isin(skewed_buckets)).unionByName(deduplicated)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // RANGE_ROWS + 1
    )
    return latest_per_key(
        df.repartitionByRange(num_partitions, *keys), keys, order
    ).sortWithinPartitions(*keys)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed groups shuffle few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based rank in ``place``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(rank.alias("place"), "*")


def top_n_by_sum(df: DataFrame, item: str, value: str, count: int) -> DataFrame:
    """Return the top ``count`` non-null items by exact ``total``, breaking ties by ascending item."""
    totals = (
        df.filter(F.col(item).isNotNull())
        .groupBy(item)
        .agg(F.coalesce(F.sum(value), F.lit(0)).alias("total"))
    )
    return top_n(totals, [F.desc("total"), item], count)
