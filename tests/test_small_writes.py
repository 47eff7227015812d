from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layover.operators import relational
from layover.sources.keyed_table import LISTING_PARALLELISM_KEY, KeyedTable
from layover.workspace import configured
from tests.comparison import assert_rows
from tests.failures import InjectedFailure


def test_small_batch_with_many_partitions_is_written_in_parallel(spark, out):
    table = KeyedTable(spark, out, ["id"], partition=F.col("id") % 40)
    table.upsert(spark.range(4000))
    files = list(Path(out).rglob("*.parquet"))
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(files) == 40 and len(task_ids) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert_rows(table.read(), [(row_id,) for row_id in range(4000)])


def test_create_keeps_latest_row_for_skewed_and_null_keys(spark, out, monkeypatch):
    monkeypatch.setattr(relational, "RANGE_ROWS", 100)
    df = spark.range(900).selectExpr(
        "nullif(if(id < 300, id % 150, 7), 0) AS code", "id"
    )
    table = KeyedTable(spark, out, ["code"], partition=F.col("code") % 3)
    table.create(df, ["id"])
    assert_rows(
        table.read(),
        [(code or None, 899 if code == 7 else code + 150) for code in range(150)],
    )
    with pytest.raises(ValueError):
        table.create(df, ["id"])


def test_spark_config_is_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", LISTING_PARALLELISM_KEY: "5"}
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    with pytest.raises(InjectedFailure), configured(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
        raise InjectedFailure
    assert {name: spark.conf.get(name, None) for name in overrides} == original_conf
