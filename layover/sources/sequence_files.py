"""Read and write delay records as Hadoop SequenceFiles.

Keys and values are ``Text``, so no custom class is needed to read them. Each value is a JSON array of
the record's nine fields as strings; unlike comma-separated text, this allows any character in a code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.schemas import DELAY_RECORD_SCHEMA
from layover.sources.hadoop_files import read_sequence, write_sequence

CODECS = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}


def write_delay_sequence(
    records: DataFrame, key: Column, path: str, compression: str | None = None
) -> None:
    """Write one key-value pair per record, block-compressed if ``compression`` names one of ``CODECS``."""
    if compression and compression not in CODECS:
        raise ValueError(
            f"compression must be one of {', '.join(CODECS)}, not {compression}"
        )
    value = F.to_json(
        F.array(*[F.col(name).cast("string") for name in DELAY_RECORD_SCHEMA])
    )
    write_sequence(
        records.select(key.cast("string"), value), path, CODECS.get(compression)
    )


def read_delay_sequence(spark: SparkSession, path: str) -> DataFrame:
    """Read delay records and their ``key`` from SequenceFiles."""
    decoded = read_sequence(spark, path).select(
        "key", F.from_json("value", "array<string>").alias("fields")
    )
    columns = [
        F.col("fields")[position].cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(DELAY_RECORD_SCHEMA.items())
    ]
    return decoded.select("key", *columns)
