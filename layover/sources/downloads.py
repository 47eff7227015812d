"""Distributed download of a list of URLs into one directory, with transfers running on the executors."""

from __future__ import annotations

import http.client
import urllib.request
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.functions.strings import base_name, trimmed
from layover.workspace import checkpoint_eagerly, shuffle_partitions

CHUNK_BYTES = 1 << 20
TIMEOUT_SECONDS = 60
# Errors PyArrow raises for a file name that is invalid on the target filesystem.
FILESYSTEM_ERRORS = (OSError, ValueError)


class SourceReadError(Exception):
    """Raised when a source cannot be read completely. Target directory errors fail the task instead."""


def _chunks(source: str) -> Iterator[bytes]:
    try:
        with urllib.request.urlopen(source, timeout=TIMEOUT_SECONDS) as response:
            while chunk := response.read(CHUNK_BYTES):
                yield chunk
            if getattr(response, "length", None):
                raise SourceReadError(f"{source} ended before its announced length")
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise SourceReadError(source) from error


def _is_reachable(source: str) -> bool:
    try:
        with closing(_chunks(source)) as chunks:
            next(chunks, None)
    except SourceReadError:
        return False
    return True


def _path_exists(filesystem: fs.FileSystem, path: str) -> bool:
    try:
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except FILESYSTEM_ERRORS:
        # Check the parent directory so that a storage error fails the task but an invalid name does not.
        filesystem.get_file_info(path.rpartition("/")[0])
        return False


@dataclass(frozen=True)
class _TargetFolder:
    """Executor-side handle to the target directory and this run's staging subdirectory."""

    uri: str
    incoming: str

    def holds(self, names: pd.Series) -> pd.Series:
        filesystem, directory = fs.FileSystem.from_uri(self.uri)
        return pd.Series(
            [_path_exists(filesystem, f"{directory}/{name}") for name in names],
            dtype=bool,
        )

    def copy(self, source: str, name: str) -> int | None:
        """Download one source and return its size, or None if it fails or the filesystem rejects the name.

        The target file is created atomically.
        """
        filesystem, directory = fs.FileSystem.from_uri(self.uri)
        target_path = f"{directory}/{name}"
        staging_path = f"{directory}/{self.incoming}/{uuid.uuid4().hex}"
        # The target did not exist when the run began, so an existing file is from an earlier task attempt.
        if not _path_exists(filesystem, target_path):
            try:
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as output:
                    for chunk in _chunks(source):
                        output.write(chunk)
            except SourceReadError:
                filesystem.delete_file(staging_path)
                return None
            try:
                filesystem.move(staging_path, target_path)
            except FILESYSTEM_ERRORS:
                filesystem.delete_file(staging_path)
                return None
        return filesystem.get_file_info(target_path).size


def _repartition_for_download(lines: DataFrame) -> DataFrame:
    """Spread downloads across tasks. The manifest is small, so Spark would otherwise use very few."""
    return lines.repartition(shuffle_partitions(lines.sparkSession), "line_id")


def _deduplicate_by_target(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("target_name").agg(
        F.min("line_id").alias("line_id"), F.min_by("source", "line_id").alias("source")
    )
    return _repartition_for_download(first_lines)


def _download_missing_files(lines: DataFrame, target: _TargetFolder) -> DataFrame:
    """Download missing files. Return ``copied_line`` and ``size_bytes`` for each requested file that is
    now in the target directory; both are null if the file already existed."""

    @F.pandas_udf("boolean")
    def target_exists(names: pd.Series) -> pd.Series:
        return target.holds(names)

    @F.pandas_udf("boolean")
    def is_reachable(sources: pd.Series) -> pd.Series:
        return sources.map(_is_reachable)

    @F.pandas_udf("long")
    def download(sources: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series(list(map(target.copy, sources, names)), dtype="Int64")

    first_lines = checkpoint_eagerly(
        _deduplicate_by_target(lines).withColumn(
            "existed", target_exists("target_name")
        )
    )
    completed = first_lines.where("existed").select("target_name")
    pending = first_lines.where(~F.col("existed"))
    fallbacks = None
    while True:
        size = download.asNondeterministic()("source", "target_name").alias(
            "size_bytes"
        )
        results = checkpoint_eagerly(
            pending.select("target_name", F.col("line_id").alias("tried"), size)
        )
        failed = results.where(F.col("size_bytes").isNull())
        copied = results.where(F.col("size_bytes").isNotNull())
        completed = completed.unionByName(copied, allowMissingColumns=True)
        if failed.isEmpty():
            return completed.withColumnRenamed("tried", "copied_line")
        candidates = (lines if fallbacks is None else fallbacks).join(
            failed, "target_name"
        )
        remaining = candidates.where(F.col("line_id") > F.col("tried")).select(
            *lines.columns
        )
        if fallbacks is None:
            # Filter out unreachable sources in parallel instead of spending one iteration on each.
            remaining = _repartition_for_download(remaining).where(
                is_reachable.asNondeterministic()("source")
            )
        fallbacks = checkpoint_eagerly(remaining)
        pending = _deduplicate_by_target(fallbacks)


def fetch_all(manifest: DataFrame, target_path: str) -> DataFrame:
    """Download each numbered line's ``url`` to ``target_path``, named by the text after its last slash.

    An optional ``source`` column specifies a mirror to read instead of the URL. The result matches
    sequential processing: a line is ``invalid`` if it has no valid file name, ``skipped`` if the file
    already exists, and otherwise ``copied`` or ``failed``. A rerun downloads only missing files.
    """
    url = trimmed(F.col("url"))
    source = F.col("source") if "source" in manifest.columns else url
    lines = manifest.where(url != "").select(
        "line_id",
        url.alias("url"),
        base_name(url).alias("target_name"),
        source.alias("source"),
    )
    has_valid_name = ~F.col("target_name").isin("", ".", "..")

    target_dir = StorageDirectory(manifest.sparkSession, target_path)
    staging_dir = f"_incoming-{uuid.uuid4().hex}"
    target_dir.create(staging_dir)
    try:
        completed = _download_missing_files(
            lines.where(has_valid_name), _TargetFolder(target_dir.uri(), staging_dir)
        )
    finally:
        target_dir.discard(staging_dir)

    line_id = F.col("line_id")
    copied_line = F.col("copied_line")
    status = (
        F.when(~has_valid_name, "invalid")
        .when(F.col("is_settled").isNull() | (line_id < copied_line), "failed")
        .when(line_id == copied_line, "copied")
        .otherwise("skipped")
    )
    size = F.when(line_id == copied_line, F.col("size_bytes"))
    return lines.join(
        completed.withColumn("is_settled", F.lit(True)), "target_name", "left"
    ).select(
        "line_id",
        "url",
        "target_name",
        status.alias("status"),
        size.alias("size_bytes"),
    )
