"""Builders for small synthetic test inputs."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from layover.schemas import FLIGHT_SCHEMA, FLIGHT_TABLE_SCHEMA, SchemaSpec

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

DEFAULT_FLIGHT = {
    **dict.fromkeys(FLIGHT_SCHEMA),
    "flight_year": 2005,
    "flight_month": 3,
    "day_of_month": 7,
    "day_of_week": 1,
    "dep_time": 905,
    "sched_dep_time": 900,
    "arr_time": 1100,
    "sched_arr_time": 1100,
    "carrier": "QQ",
    "flight_num": "10",
    "tail_num": "T1",
    "elapsed": 115,
    "sched_elapsed": 120,
    "arr_delay": 0,
    "dep_delay": 0,
    "origin": "AAA",
    "dest": "BBB",
    "distance": 500,
    "cancelled": 0,
    "diverted": 0,
}


def flight(**overrides: object) -> dict:
    return DEFAULT_FLIGHT | overrides


def flight_line(**overrides: object) -> str:
    record = flight(**overrides)
    return ",".join(
        "NA" if record[name] is None else str(record[name]) for name in FLIGHT_SCHEMA
    )


def xml_record(**overrides: str | None) -> str:
    """Build an XML delay record. Values are inserted unescaped; ``None`` omits the child element."""
    children = {
        "key": "0",
        "year": "2005",
        "month": "03",
        "date": "07",
        "dayofweek": "1",
        "depdelay": "4",
        "arrdelay": "-2",
        "origin": "AAA",
        "destination": "BBB",
        "carrier": "QQ",
    } | overrides
    body = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in children.items() if text is not None
    )
    return f"<rec>{body}</rec>"


def zip_bytes(
    entries: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def arrow_table(schema: SchemaSpec, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: SchemaSpec, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def numbered_flights(flights: Iterable[Mapping]) -> list[dict]:
    return [
        {"record_id": record_id, **record}
        for record_id, record in enumerate(flights, start=1)
    ]


def make_flights_df(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, FLIGHT_TABLE_SCHEMA, numbered_flights(flights))


def write_table(
    directory: Path, name: str, schema: SchemaSpec, rows: Iterable[tuple | Mapping]
) -> str:
    path = directory / f"{name}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_files(
    directory: Path, files: Mapping[str, Iterable[str] | str | bytes]
) -> str:
    """Write files from bytes, a string or an iterable of lines, terminating each line with LF."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if not isinstance(content, str | bytes):
            content = "".join(f"{line}\n" for line in content)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_output_lines(directory: Path | str) -> list[str]:
    """Read all lines from the part files of a text output, in file name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]
