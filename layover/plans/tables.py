"""Paths and loaders for the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.sources.flights import read_flights
from layover.sources.text import read_lines


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flights(spark, table_path(data_dir, "flights"))


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, name))
