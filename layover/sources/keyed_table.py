"""A Parquet table with one current row per key, updated through batch upserts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover.filesystem import StorageDirectory
from layover.operators.relational import latest_per_key_sorted, latest_per_key
from layover.sources.versions import VersionStore
from layover.workspace import configured

FULL, CHANGES, PART = "full", "changes", "part"
HORIZON_MARKER = "_HORIZON"
# By default, Spark launches one task per directory when listing many directories.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# The cost of a small batch depends on file count rather than size, so avoid coalescing it into one task.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class KeyedTable:
    """A merge-on-read table in which each partition has a base snapshot followed by deltas of changed rows.

    ``partition`` is an integer expression derived from the key, such as its month. An upsert reads
    only the affected partitions and writes only the changed rows. Once a partition has ``fold_after``
    deltas, the next one triggers compaction into a new snapshot. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        partition: Column | None = None,
        fold_after: int = 32,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._key = list(key)
        self._schema = schema
        self._partition = F.lit(0) if partition is None else F.zeroifnull(partition)
        self._fold_after = fold_after

    def _folders(self, version_path: str, subdir: str) -> dict[int, str]:
        partition_dirs = StorageDirectory(self._spark, version_path).find(
            f"{subdir}/{PART}=*"
        )
        return {
            int(name.rpartition("=")[2]): f"{version_path}/{name}"
            for name in partition_dirs
        }

    def _live(self) -> dict[int, list[str]]:
        """Map each retained partition to its base snapshot directory followed by its delta directories."""
        active_dirs, cutoff = defaultdict(list), self.horizon()
        for version_path in self._versions.complete().values():
            for partition, directory in self._folders(version_path, CHANGES).items():
                active_dirs[partition].append(directory)
            active_dirs |= {
                partition: [directory]
                for partition, directory in self._folders(version_path, FULL).items()
            }
        return {
            partition: dirs
            for partition, dirs in active_dirs.items()
            if cutoff is None or partition >= cutoff
        }

    def _join_keys(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        keys = right.select(F.struct(*self._key).alias("_key"))
        return left.join(keys, F.struct(*self._key) == F.col("_key"), how)

    def _open(self, dirs: Sequence[str], schema: StructType | None) -> DataFrame:
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        with configured(
            self._spark,
            {LISTING_PARALLELISM_KEY: self._spark.sparkContext.defaultParallelism},
        ):
            return reader.parquet(*dirs)

    def _current(
        self, histories: Collection[list[str]], schema: StructType | None
    ) -> DataFrame:
        base_rows = self._open([dirs[0] for dirs in histories], schema)
        max_versions = max(map(len, histories), default=0)
        if max_versions <= 1:
            return base_rows
        delta_dirs = [directory for dirs in histories for directory in dirs[1:]]
        changes = self._open(delta_dirs, base_rows.schema)
        if max_versions > 2:
            # Paths sort by version number.
            changes_with_path = changes.select("*", "_metadata.file_path")
            changes = latest_per_key(changes_with_path, self._key, ["file_path"]).drop(
                "file_path"
            )
        return self._join_keys(base_rows, changes, "left_anti").unionByName(changes)

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalance to write each small partition as one file and split large ones across tasks.
        rebalanced = df.withColumn(PART, self._partition).hint("rebalance", PART)
        with configured(df.sparkSession, SMALL_WRITE_SETTINGS):
            rebalanced.sortWithinPartitions(PART, *self._key).write.partitionBy(
                PART
            ).parquet(path)

    def exists(self) -> bool:
        latest = list(self._versions.complete().values())[-1:]
        return any(
            StorageDirectory(self._spark, path).holds(subdir)
            for path in latest
            for subdir in (FULL, CHANGES)
        )

    def horizon(self) -> int | None:
        """Return the retention cutoff (the lowest partition value retained), or None if none was set."""
        latest = [
            StorageDirectory(self._spark, path)
            for path in list(self._versions.complete().values())[-1:]
        ]
        return next(
            (
                int(directory.read_text(HORIZON_MARKER))
                for directory in latest
                if directory.holds(HORIZON_MARKER)
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the current row for every key. An empty table requires an explicit schema."""
        return self._current(self._live().values(), self._schema)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that ``df`` maps to, pruning all other partitions."""
        active_dirs = self._live()
        affected = (
            df.agg(F.collect_set(self._partition)).first()[0]
            if len(active_dirs) > 1
            else active_dirs
        )
        return self._current(
            [
                active_dirs[partition]
                for partition in affected
                if partition in active_dirs
            ],
            df.schema,
        )

    def stored_rows(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``df``."""
        return self._join_keys(self.read_beside(df), df, "left_semi")

    def with_stored_rows(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the current rows that have matching keys."""
        return df.unionByName(self.stored_rows(df))

    def create(self, df: DataFrame, order_by: Sequence[Column | str]) -> None:
        """Create the table from the latest row per key according to ``order_by``, using a single shuffle."""
        if self._versions.complete():
            raise ValueError(
                f"{self._versions.latest()} is in the way of a new keyed table"
            )
        latest = latest_per_key_sorted(
            df.withColumn(PART, self._partition), [PART, *self._key], order_by
        )
        with self._versions.writing() as path:
            latest.write.partitionBy(PART).parquet(f"{path}/{FULL}")

    def upsert(
        self, changes: DataFrame, version: int | None = None, cutoff: int | None = None
    ) -> None:
        """Atomically insert or replace rows. ``changes`` must have at most one row per key.

        Streaming jobs pass the batch ID as ``version`` so that replayed batches are ignored.
        Partitions below the retention ``cutoff`` expire permanently.
        """
        if version is not None and self._versions.has(version):
            return
        exists, active_dirs = self.exists(), self._live()
        if self._versions.complete() and not exists:
            raise ValueError(
                f"{self._versions.latest()} is not a version of a keyed table"
            )
        previous_cutoff = self.horizon()
        cutoff = max(
            (value for value in (cutoff, previous_cutoff) if value is not None),
            default=None,
        )
        with self._versions.writing(version) as path:
            self._write(changes, f"{path}/{CHANGES if exists else FULL}")
            histories = [
                [*active_dirs.get(partition, []), delta_dir]
                for partition, delta_dir in self._folders(path, CHANGES).items()
            ]
            if to_compact := [
                dirs for dirs in histories if len(dirs) > self._fold_after + 1
            ]:
                self._write(self._current(to_compact, changes.schema), f"{path}/{FULL}")
            if cutoff is not None:
                StorageDirectory(self._spark, path).write_text(
                    HORIZON_MARKER, str(cutoff)
                )
        if to_compact or cutoff != previous_cutoff:
            # Retain the previously active versions because readers may still be using them.
            in_use = {
                directory.rsplit("/", 2)[0]
                for dirs in active_dirs.values()
                for directory in dirs
            }
            self._versions.release_except({path, *in_use})
