"""Parallel extraction of ZIP archives into one row per file."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.schemas import to_ddl
from layover.sources.tables import is_table, read_table

DOWNLOAD_TABLE_SCHEMA = {"line_id": "bigint", "url": "string", "zip_bytes": "binary"}
ENTRY_SCHEMA = {
    "line_id": "bigint",
    "archive": "string",
    "entry_name": "string",
    "content": "binary",
    "error": "string",
}
# Approximate number of uncompressed bytes that a task buffers at a time.
BATCH_BYTES = 32 << 20
# A binary value has a signed 32-bit length in Spark, Arrow and Parquet alike.
MAX_VALUE_BYTES = 2**31 - 1
ENTRY_SIGNATURE = b"PK\x03\x04"
UTF8_NAME_FLAG = 0x800
# Exceptions that reading a corrupt, encrypted or unsupported archive can raise.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as ``line_id``, ``archive`` and ``zip_bytes``.

    For raw files, ``archive`` is the file path and ``line_id`` is null.
    """
    if is_table(spark, path):
        downloads = read_table(spark, path, DOWNLOAD_TABLE_SCHEMA).withColumnRenamed(
            "url", "archive"
        )
        return downloads.filter(F.col("zip_bytes").isNotNull())
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("path").alias("archive"),
        F.col("content").alias("zip_bytes"),
    )


def _decode_entry_name(entry: zipfile.ZipInfo) -> str:
    """Decode an entry's name. Many tools write UTF-8 without setting the UTF-8 flag."""
    if entry.flag_bits & UTF8_NAME_FLAG:
        return entry.orig_filename
    try:
        return entry.orig_filename.encode("cp437").decode()
    except UnicodeDecodeError:
        return entry.orig_filename


def _extract_files(zip_bytes: bytes, batch_bytes: int) -> Iterable[tuple[str, bytes]]:
    """Return an archive's files as ``(name, content)`` pairs, raising up front if any is unreadable."""
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    # In a truncated archive, zipfile may find the central directory of a nested archive.
    first_offset = min(
        (entry.header_offset for entry in archive.infolist()), default=None
    )
    if zip_bytes.startswith(ENTRY_SIGNATURE) and first_offset != 0:
        raise zipfile.BadZipFile("the directory does not list the first entry")
    entries = [
        entry for entry in archive.infolist() if not entry.orig_filename.endswith("/")
    ]
    for entry in entries:
        if entry.file_size > MAX_VALUE_BYTES:
            raise OverflowError(
                f"{_decode_entry_name(entry)} has {entry.file_size} bytes, too many for one value"
            )
    files = ((_decode_entry_name(entry), archive.read(entry)) for entry in entries)
    if sum(entry.file_size for entry in entries) <= batch_bytes:
        return list(files)
    # Too large to buffer: validate every file first, then decompress them again one at a time.
    for entry in entries:
        with archive.open(entry) as stream:
            while stream.read(batch_bytes):
                pass
    return files


def unpack_archives(archives: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Return one ``ENTRY_SCHEMA`` row per file, and a single ``error`` row per unreadable archive.

    An archive also counts as unreadable if it contains a file of 2 GiB or more, which exceeds the
    size limit for a binary value. This is detected from the central directory before extraction.
    """

    def extract_rows(
        line_id: int | None, archive: str, zip_bytes: bytes
    ) -> Iterable[tuple]:
        try:
            files = _extract_files(zip_bytes, batch_bytes)
        except ARCHIVE_ERRORS as error:
            return [(line_id, archive, None, None, repr(error))]
        return ((line_id, archive, name, content, None) for name, content in files)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string()]
        return pa.record_batch(
            list(map(pa.array, zip(*rows), types)), names=list(ENTRY_SCHEMA)
        )

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for archive_row in zip(*batch.columns):
                for row in extract_rows(*(value.as_py() for value in archive_row)):
                    rows.append(row)
                    buffered_bytes += len(row[3] or b"")
                    if buffered_bytes >= batch_bytes:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield to_record_batch(rows)

    return archives.select("line_id", "archive", "zip_bytes").mapInArrow(
        unpack_batches, to_ddl(ENTRY_SCHEMA)
    )


def decode_text_entries(entries: DataFrame) -> DataFrame:
    """Return the ``text`` of entries that match ``*.txt`` (case-insensitive) and are valid UTF-8."""
    text = F.col("content").cast("string")
    is_text = F.col("entry_name").rlike(r"(?i)\.txt\z") & F.is_valid_utf8(text)
    return entries.filter(is_text).select(text.alias("text"))
