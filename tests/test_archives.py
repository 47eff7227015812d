"""Tests for ZIP ingestion and downloads. All archives are synthetic; some are intentionally corrupt."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections import Counter
from pathlib import Path

import pytest

from layover.jobs import archives as jobs
from layover.plans import archives as plans
from layover.sources import archives, downloads
from tests.builders import write_files, zip_bytes
from tests.comparison import assert_rows, sql_rows

ENTRIES = [
    ("a.txt", b"first"),
    ("a.txt", b"second"),
    ("é/b.bin", bytes(range(256))),
    ("none", b""),
]


def extract_with_zipfile(data_dir):
    for line_id, content in sql_rows(
        "SELECT line_id, zip_bytes FROM zip_downloads", data_dir
    ):
        if content and zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            files = [entry for entry in archive.infolist() if not entry.is_dir()]
            yield from (
                (line_id, entry.filename, archive.read(entry)) for entry in files
            )


def read_folder_files(directory):
    return {path.name: path.read_bytes() for path in Path(directory).iterdir()}


def test_ingested_entries_match_archived_file_size_and_hash(spark, data_dir):
    expected = [
        (line_id, name, len(content), hashlib.sha256(content).hexdigest())
        for line_id, name, content in extract_with_zipfile(data_dir)
    ]
    assert_rows(plans.zip_ingest(spark, data_dir), expected)


def test_archive_word_count_returns_occurrence_and_entry_counts(spark, data_dir):
    word_counts, entry_counts = Counter(), Counter()
    for _, name, content in extract_with_zipfile(data_dir):
        text = content.decode(errors="ignore")
        if name.lower().endswith(".txt") and text.encode() == content:
            words = re.findall("[^ \t\n\r\f]+", text)
            word_counts.update(words)
            entry_counts.update(set(words))
    expected = [
        (word, count, entry_counts[word]) for word, count in word_counts.items()
    ]
    assert_rows(plans.archive_word_count(spark, data_dir), expected)


@pytest.fixture
def zip_folder(tmp_path):
    valid_zip = zip_bytes([*ENTRIES, ("folder/", b"")], zipfile.ZIP_STORED)
    nested_zip = zip_bytes([("inner.zip", valid_zip)], zipfile.ZIP_STORED)
    files = {
        "sound.zip": valid_zip,
        "unflagged.zip": zip_bytes([("XX", b"1")]).replace(b"XX", "é".encode()),
        "flipped.zip": valid_zip.replace(b"second", b"sekond"),
        "cut.zip": valid_zip[:-5],
        "cut-around-another.zip": nested_zip[:-30],
    }
    return write_files(tmp_path / "in", files)


def test_ingests_only_fully_readable_archives(spark, zip_folder, out):
    entries = jobs.zip_ingest(spark, zip_folder, out)
    assert_rows(entries.select("entry_name", "content"), [*ENTRIES, ("é", b"1")])
    unreadable = spark.read.parquet(f"{out}/outcome=unreadable").collect()
    names = {Path(row.archive).name for row in unreadable}
    assert names == {"flipped.zip", "cut.zip", "cut-around-another.zip"}


def test_unpacked_rows_are_independent_of_batch_size(spark, zip_folder):
    archives_df = archives.read_archives(spark, zip_folder)
    assert_rows(
        archives.unpack_archives(archives_df, batch_bytes=4),
        archives.unpack_archives(archives_df).collect(),
    )


def test_reports_error_for_oversized_entry(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("huge.bin", b"x")
        # The central directory is written on close, so it records this fake size.
        archive.getinfo("huge.bin").file_size = 3 << 30
    rows = [
        (1, "huge.zip", buffer.getvalue()),
        (2, "small.zip", zip_bytes([("a.txt", b"a")])),
    ]
    archives_df = spark.createDataFrame(
        rows, "line_id long, archive string, zip_bytes binary"
    )
    oversized_row, small_row = (
        archives.unpack_archives(archives_df).orderBy("line_id").collect()
    )
    assert (
        oversized_row.content is None
        and "huge.bin has 3221225472 bytes" in oversized_row.error
    )
    assert (small_row.content, small_row.error) == (b"a", None)


def test_fetch_rerun_copies_only_missing_files(spark, tmp_path):
    source_dir = Path(
        write_files(tmp_path / "served", {"a.gz": b"new", "b.zip": b"", "c.zip": b"c"})
    )
    target_dir = write_files(tmp_path / "tar get", {"c.zip": b"already here"})
    urls = [
        f"{source_dir.as_uri()}/{name}"
        for name in ("a.gz", "b.zip", "c.zip", "late.zip", "")
    ]
    manifest_dir = write_files(
        tmp_path / "list", {"urls.txt": ["nonsense:a/a.gz", *urls, " "]}
    )

    first_report = jobs.manifest_fetch(
        spark, manifest_dir, target_dir, str(tmp_path / "report")
    )
    statuses = [row.status for row in first_report.orderBy("line_id").collect()]
    assert statuses == ["failed", "copied", "copied", "skipped", "failed", "invalid"]
    assert read_folder_files(target_dir) == {
        "a.gz": b"new",
        "b.zip": b"",
        "c.zip": b"already here",
    }

    write_files(source_dir, {"a.gz": b"changed", "late.zip": b"late"})
    second_report = jobs.manifest_fetch(spark, manifest_dir, target_dir).filter(
        "status = 'copied'"
    )
    assert_rows(second_report.select("target_name", "size_bytes"), [("late.zip", 4)])
    assert read_folder_files(target_dir)["a.gz"] == b"new"


def test_fetch_discards_partial_download_and_falls_back_to_next_source(
    spark, tmp_path, out, monkeypatch
):
    def fake_chunks(source):
        yield source.encode()
        if "breaks" in source:
            raise downloads.SourceReadError(source)

    monkeypatch.setattr(downloads, "_chunks", fake_chunks)
    urls = ["breaks/a", "breaks-too/a", "sound/a", "unused/a", "breaks/b"]
    report = jobs.manifest_fetch(
        spark, write_files(tmp_path / "list", {"urls.txt": urls}), out
    )
    statuses = [row.status for row in report.orderBy("line_id").collect()]
    assert statuses == ["failed", "failed", "copied", "skipped", "failed"]
    assert read_folder_files(out) == {"a": b"sound/a"}


def test_file_name_rejected_by_filesystem_fails_only_its_manifest_row(
    spark, tmp_path, out
):
    source_uri = Path(write_files(tmp_path / "served", {"a": b"data"}), "a").as_uri()
    lines = [
        ("n" * 256, source_uri),
        ("n" * 256, source_uri),
        ("d" * 256, "dead"),
        ("n\0l", source_uri),
        ("n" * 255, source_uri),
    ]
    manifest = spark.createDataFrame(
        [(line_id, *line) for line_id, line in enumerate(lines)],
        ["line_id", "url", "source"],
    )
    report = downloads.fetch_all(manifest, out).select("line_id", "status")
    assert_rows(report, list(enumerate(["failed"] * 4 + ["copied"])))
    assert read_folder_files(out) == {"n" * 255: b"data"}


def test_copy_retry_reuses_file_from_previous_attempt(tmp_path):
    source = Path(write_files(tmp_path / "served", {"a": b"first"}), "a")
    write_files(tmp_path / "target" / "incoming", {})
    target = downloads._TargetFolder((tmp_path / "target").as_uri(), "incoming")
    assert target.copy(source.as_uri(), "a") == 5
    source.unlink()
    assert target.copy(source.as_uri(), "a") == 5
