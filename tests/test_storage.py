from __future__ import annotations

import itertools
import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layover import workspace
from layover.jobs import storage as jobs
from layover.sources.keyed_table import KeyedTable
from layover.sources.versions import VersionStore
from tests.builders import make_df, write_files
from tests.comparison import assert_rows
from tests.failures import InjectedFailure


@pytest.fixture
def entries():
    rng = random.Random(3)
    return [(rng.choice([5, 5, 5, *range(0, 40, 2)]), number) for number in range(300)]


@pytest.fixture
def sorted_table(spark, tmp_path, configure, entries):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f"{key},{number}" for key, number in entries] + [",999"]
    input_dir = write_files(tmp_path / "in", {"a.txt": lines})
    table_path = str(tmp_path / "table")
    jobs.sorted_key_table(
        spark, input_dir, table_path, "key", "number", layout="key:int,number:int"
    )
    return table_path


def test_part_files_are_globally_sorted(sorted_table, entries):
    rows_per_file = [
        pq.read_table(file).to_pylist()
        for file in sorted(Path(sorted_table).glob("part-*"))
    ]
    assert len(rows_per_file) > 1
    assert [tuple(row.values()) for row in itertools.chain(*rows_per_file)] == sorted(
        entries
    )


@pytest.mark.parametrize("start", [5, 11, 99])
def test_range_scan_numbers_rows_from_start_key(
    spark, sorted_table, out, entries, start
):
    expected = sorted(entry for entry in entries if entry[0] >= start)
    scanned_df = jobs.key_range_scan(spark, sorted_table, out, "key", str(start))
    assert_rows(
        scanned_df,
        [(row_number, *entry) for row_number, entry in enumerate(expected, start=1)],
    )


def test_lookup_returns_first_entry_per_distinct_key(
    spark, sorted_table, tmp_path, out, entries
):
    keys_dir = write_files(
        tmp_path / "keys", {"keys.txt": ["5", "5", "7", "12", "junk"]}
    )
    expected = [min(entry for entry in entries if entry[0] == key) for key in (5, 12)]
    assert_rows(
        jobs.key_lookup(spark, sorted_table, keys_dir, out, "key", "number"), expected
    )


def corrupt_parquet_pages(file):
    """Deliberately corrupt a Parquet file's pages but not its footer, so that reading its rows fails."""
    content = file.read_bytes()
    file.write_bytes(content[:4] + bytes(40) + content[44:])
    file.with_name(f".{file.name}.crc").unlink()


def test_lookup_skips_data_between_distant_keys(
    spark, sorted_table, tmp_path, out, entries
):
    part_files = Path(sorted_table).glob("part-*")
    skippable_files = [
        file
        for file in part_files
        if not {0, 38} & set(pq.read_table(file)[0].to_pylist())
    ]
    assert skippable_files
    for file in skippable_files:
        corrupt_parquet_pages(file)
    keys_dir = write_files(tmp_path / "keys", {"keys.txt": ["0", "38"]})
    expected = [min(entry for entry in entries if entry[0] == key) for key in (0, 38)]
    assert_rows(
        jobs.key_lookup(spark, sorted_table, keys_dir, out, "key", "number"), expected
    )


def test_uncommitted_version_is_ignored(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path / "odd [name]"))
    with store.writing() as committed_path:
        pass
    with pytest.raises(InjectedFailure), store.writing() as uncommitted_path:
        write_files(Path(uncommitted_path), {"part-0": "half"})
        raise InjectedFailure
    assert store.complete() == {0: committed_path}
    assert store.has(0) and not store.has(1)


def test_cleanup_removes_only_versions_from_current_run(spark, out):
    with VersionStore(spark, out).writing():
        pass
    second_run_store = VersionStore(spark, out)
    for _ in range(3):
        with second_run_store.writing():
            pass
    second_run_store.release_before(3)
    assert list(second_run_store.complete()) == [0, 3]


def test_upserts_match_dict_updates_across_compactions(spark, out):
    rng, expected = random.Random(4), {}
    table = KeyedTable(spark, out, ["day", "code"], fold_after=2)
    keys = list(itertools.product([None, 1, 2], [None, "a", "b"]))
    schema = {"day": "int", "code": "string", "value": "int"}
    for version in range(8):
        changes = dict.fromkeys(rng.sample(keys, 3), version)
        table.upsert(
            make_df(spark, schema, [(*key, n) for key, n in changes.items()]), version
        )
        table.upsert(make_df(spark, schema, [(1, "repeated batch", 0)]), version)
        expected |= changes
        assert_rows(table.read(), [(*key, value) for key, value in expected.items()])
    assert list(VersionStore(spark, out).complete()) == [3, 4, 5, 6, 7]


def test_upserts_and_compaction_skip_unaffected_partitions(spark, out):
    schema = {"year": "int", "code": "string", "value": "int"}
    table = KeyedTable(
        spark, out, ["year", "code"], partition=F.col("year"), fold_after=1
    )
    table.upsert(
        make_df(
            spark,
            schema,
            [(year, code, 0) for year in range(2003, 2009) for code in "ab"],
        )
    )
    unaffected_files = {
        file
        for file in table.read().inputFiles()
        if "=2003/" not in file and "=2008/" not in file
    }
    for value in (1, 2):
        batch_df = make_df(
            spark, schema, [(2003, "a", value), (2008, "a", value), (2009, "a", value)]
        )
        assert not unaffected_files & set(table.with_stored_rows(batch_df).inputFiles())
        table.upsert(batch_df)
    assert len(unaffected_files) == 4 and unaffected_files < set(
        table.read().inputFiles()
    )
    compacted_dir = Path(VersionStore(spark, out).latest(), "full")
    assert sorted(path.name for path in compacted_dir.glob("part=*")) == [
        "part=2003",
        "part=2008",
    ]
    assert_rows(
        table.read().filter("value > 0"),
        [(year, "a", 2) for year in (2003, 2008, 2009)],
    )
    assert table.read().count() == 13


def test_upsert_rejects_non_keyed_versioned_output(spark, out):
    with VersionStore(spark, out).writing():
        pass
    with pytest.raises(ValueError, match="not a version of a keyed table"):
        KeyedTable(spark, out, ["id"]).upsert(spark.range(1))


def cluster_session(checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session(None))
    assert (
        workspace.get_checkpoint_dir(cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (workspace.scratch_path(spark, "same") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        workspace.get_checkpoint_dir(spark)
    )
