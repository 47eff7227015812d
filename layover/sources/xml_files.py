"""Read and write delay records as XML: a ``recs`` root with one ``rec`` element per record."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.functions.parsing import to_int, with_columns_no_pushdown
from layover.functions.strings import trimmed, zero_pad
from layover.schemas import DELAY_RECORD_SCHEMA, ROUTE_COLUMNS, SchemaSpec, to_ddl
from layover.sources.offsets import read_chunks
from layover.sources.tables import is_table, read_table
from layover.sources.text import relative_file_name, percent_decode
from layover.workspace import ensure_min_partitions

ROOT_TAG, RECORD_TAG = "recs", "rec"
# Maps the child elements after a record's key to their columns, in output order.
XML_TAG_TO_COLUMN = {
    "year": "flight_year",
    "month": "flight_month",
    "date": "day_of_month",
    "dayofweek": "day_of_week",
    "depdelay": "dep_delay",
    "arrdelay": "arr_delay",
    "origin": "origin",
    "destination": "dest",
    "carrier": "carrier",
}
# Characters that XML 1.0 does not allow, even when escaped.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
DOCUMENT_TABLE_SCHEMA = {"file_name": "string", "xml_text": "string"}
# For table input, records from documents above this size are repartitioned before parsing.
LARGE_DOCUMENT_BYTES = 1 << 20
# Spark's XML reader cannot split files, so cap each output file at this many records (about 40 MB).
MAX_RECORDS_PER_FILE = 200_000


def write_delay_xml(records: DataFrame, key: str, path: str) -> None:
    """Write well-formed, escaped XML files of bounded size. Month and date are padded to two digits."""
    columns = {name: F.col(name) for name in DELAY_RECORD_SCHEMA}
    columns |= {
        name: zero_pad(F.col(name), 2) for name in ("flight_month", "day_of_month")
    }
    columns |= {
        name: F.regexp_replace(name, FORBIDDEN_CHARACTERS, "") for name in ROUTE_COLUMNS
    }
    children = [columns[name].alias(tag) for tag, name in XML_TAG_TO_COLUMN.items()]
    elements = records.select(F.col(key).alias("key"), *children)
    options = {
        "rootTag": ROOT_TAG,
        "rowTag": RECORD_TAG,
        "indent": "",
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
    }
    elements.write.options(**options).format("xml").save(path)

    # Spark always creates the first part file, but omits the root element if it has no records.
    output_dir = StorageDirectory(records.sparkSession, path)
    for name in output_dir.find("part-00000-*"):
        if output_dir.size(name) == 0:
            output_dir.write_text(name, f"<{ROOT_TAG}></{ROOT_TAG}>\n", exists_ok=True)


def scan_xml(
    spark: SparkSession, path: str, layout: SchemaSpec, record_tag: str
) -> DataFrame:
    """Read one row per record of well-formed XML, preserving whitespace. A malformed record fails the job."""
    options = {
        "rowTag": record_tag,
        "mode": "FAILFAST",
        "ignoreSurroundingSpaces": "false",
    }
    return spark.read.schema(to_ddl(layout)).options(**options).format("xml").load(path)


def read_delay_xml(
    spark: SparkSession, path: str, types: SchemaSpec = DELAY_RECORD_SCHEMA
) -> DataFrame:
    """Read ``key`` and the delay record columns from XML files that are known to be valid."""
    # Spark's XML reader fails on the minimum integer value, so read numbers as strings and cast them.
    elements = scan_xml(
        spark, path, dict.fromkeys(["key", *XML_TAG_TO_COLUMN], "string"), RECORD_TAG
    )
    record_columns = [
        F.col(tag).cast(types[name]).alias(name)
        for tag, name in XML_TAG_TO_COLUMN.items()
    ]
    return elements.select(F.col("key").cast("long"), *record_columns)


def _read_xml_chunks(spark: SparkSession, path: str, end_tag: str) -> DataFrame:
    """Split documents on the record end tag so that large documents can be parsed in parallel."""
    if not is_table(spark, path):
        return read_chunks(spark, path, end_tag).withColumnRenamed(
            "byte_offset", "position"
        )

    def split_documents(documents: DataFrame) -> DataFrame:
        split_df = documents.select(
            "file_name", F.split("xml_text", re.escape(end_tag)).alias("pieces")
        )
        chunks = with_columns_no_pushdown(split_df, last=F.size("pieces") - 1).select(
            "file_name", "last", F.posexplode_outer("pieces").alias("position", "line")
        )
        return chunks.withColumn("is_closed", F.col("position") < F.col("last")).drop(
            "last"
        )

    documents = read_table(spark, path, DOCUMENT_TABLE_SCHEMA)
    is_large = F.octet_length("xml_text") > LARGE_DOCUMENT_BYTES
    large_doc_chunks = split_documents(documents.filter(is_large)).repartition(
        "file_name", "position"
    )
    return split_documents(ensure_min_partitions(documents.filter(~is_large))).union(
        large_doc_chunks
    )


def _parse_child_elements(element: Column) -> Column:
    """Parse a record into a struct of child values by tag, with ``_corrupt_record`` set if malformed."""
    # from_xml is case-insensitive but XML is not, so rename tags like <Year> to stop them matching.
    known_tags = rf"(?:{'|'.join(XML_TAG_TO_COLUMN)})[\s/>]"
    sanitized = F.regexp_replace(
        element, rf"<(/?+)(?!{known_tags})(?=(?i){known_tags})", "<$1other-"
    )
    layout = dict.fromkeys(XML_TAG_TO_COLUMN, "array<string>") | {
        "_corrupt_record": "string"
    }
    options = {
        "ignoreSurroundingSpaces": "false",
        "excludeAttribute": "true",
        "columnNameOfCorruptRecord": "_corrupt_record",
    }
    return F.from_xml(sanitized, to_ddl(layout), options)


def read_delay_xml_permissive(
    spark: SparkSession,
    path: str,
    root_tag: str = ROOT_TAG,
    record_tag: str = RECORD_TAG,
) -> DataFrame:
    """Read possibly corrupt XML files, validating each record independently.

    A record spans from a start tag to the next end tag. It is valid if it is well-formed, has all
    nine child elements and its integer fields parse. If a child is repeated, the first is used.

    Returns one row per record, with ``file_name``, a ``position`` that increases within the file,
    the raw ``element``, ``is_good`` and the delay record columns. The content after a file's last
    record produces a row where ``is_good`` is null and ``closes_root`` indicates whether the file
    ends with the closing root tag.
    """
    start_tag = f"<{record_tag}>"
    end_tag = f"</{record_tag}>"
    text = F.col("line")
    is_closed = F.col("is_closed")
    start = F.instr(text, start_tag)
    element = F.when(
        is_closed & (start > 0), F.concat(F.substr(text, start), F.lit(end_tag))
    )
    closes_root = ~is_closed & trimmed(text).endswith(f"</{root_tag}>")
    elements = _read_xml_chunks(spark, path, end_tag).select(
        "file_name",
        "position",
        element.alias("element"),
        closes_root.alias("closes_root"),
    )
    first_values = {
        name: F.get(f"children.{tag}", 0) for tag, name in XML_TAG_TO_COLUMN.items()
    }
    record_columns = {
        name: to_int(first_values[name]) if dtype == "int" else first_values[name]
        for name, dtype in DELAY_RECORD_SCHEMA.items()
    }
    has_all_fields = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in DELAY_RECORD_SCHEMA)
    )
    is_valid = F.col("children._corrupt_record").isNull() & has_all_fields
    return (
        with_columns_no_pushdown(
            elements, children=_parse_child_elements(F.col("element"))
        )
        .withColumns(record_columns)
        .withColumn("is_good", F.when(F.col("element").isNotNull(), is_valid))
        .drop("children")
    )


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every document, including empty files, which a scan would omit."""
    if is_table(spark, path):
        return read_table(spark, path, DOCUMENT_TABLE_SCHEMA).select("file_name")
    uris = spark.createDataFrame(spark.read.text(path).inputFiles(), "string")
    return uris.select(
        percent_decode(relative_file_name(spark, path, F.col("value"))).alias(
            "file_name"
        )
    )
