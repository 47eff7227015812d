"""Read and write delay records as Avro key-value pairs, compatible with Hadoop's Avro formats."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.schemas import DELAY_COLUMNS, DELAY_RECORD_SCHEMA, to_ddl

# Spark ships this class, but registers the short name "avro" only with an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Maps the value record's fields, in write order, to DataFrame columns.
AVRO_FIELD_TO_COLUMN = {
    "year": "flight_year",
    "month": "flight_month",
    "date": "day_of_month",
    "dayOfWeek": "day_of_week",
    "depDelay": "dep_delay",
    "arrDelay": "arr_delay",
    "origin": "origin",
    "destination": "dest",
    "carrier": "carrier",
}
RECORD_SCHEMA = {
    "type": "record",
    "name": "DelayRecord",
    "namespace": "layover",
    "fields": [
        {
            "name": field,
            "type": (
                ["int", "null"]
                if column in DELAY_COLUMNS
                else DELAY_RECORD_SCHEMA[column]
            ),
        }
        for field, column in AVRO_FIELD_TO_COLUMN.items()
    ],
}
PAIR_SCHEMA = {
    "type": "record",
    "name": "KeyValuePair",
    "namespace": "org.apache.avro.mapreduce",
    "fields": [
        {"name": "key", "type": "null"},
        {"name": "value", "type": RECORD_SCHEMA},
    ],
}


def write_delay_avro(records: DataFrame, path: str) -> None:
    """Write one key-value pair per record, with a null key. Only the delay fields are nullable."""
    value = F.struct(
        *[F.col(column).alias(field) for field, column in AVRO_FIELD_TO_COLUMN.items()]
    )
    pairs = records.select(F.lit(None).alias("key"), value.alias("value"))
    pairs.write.option("avroSchema", json.dumps(PAIR_SCHEMA)).format(AVRO_FORMAT).save(
        path
    )


def read_delay_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read the delay record from each pair. Fields are resolved by name, regardless of the record name."""
    value_ddl = to_ddl(
        {
            field: DELAY_RECORD_SCHEMA[column]
            for field, column in AVRO_FIELD_TO_COLUMN.items()
        }
    )
    pairs = (
        spark.read.schema(f"value struct<{value_ddl}>").format(AVRO_FORMAT).load(path)
    )
    return pairs.select("value.*").withColumnsRenamed(AVRO_FIELD_TO_COLUMN)
