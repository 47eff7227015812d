from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from layover.session import build_session
from tests.odd_tables import write_edge_case_tables

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("layover tests", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_splits(
    spark: SparkSession, configure: Callable[[str, object], None]
) -> Iterator[None]:
    """Use input splits of a few hundred bytes so that records cross split boundaries."""
    configure("spark.sql.files.maxPartitionBytes", 307)
    configure("spark.sql.files.openCostInBytes", 1)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("mapreduce.input.fileinputformat.split.maxsize", "307")
    yield
    hadoop_conf.unset("mapreduce.input.fileinputformat.split.maxsize")


@pytest.fixture(scope="session")
def standard_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(params=["standard_tables", "odd_tables"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")
