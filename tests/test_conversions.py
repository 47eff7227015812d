"""Tests for XML, Avro and SequenceFile conversions. The malformed documents are synthetic."""

from __future__ import annotations

import bz2
import gzip
import json
from pathlib import Path
from xml.etree import ElementTree

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from layover.jobs import conversions as jobs
from layover.operators import audits
from layover.operators.flights import delay_records
from layover.schemas import DELAY_RECORD_SCHEMA, FLIGHT_TABLE_SCHEMA
from layover.sources import avro_files, sequence_files, xml_files
from tests.builders import (
    flight,
    flight_line,
    make_flights_df,
    read_output_lines,
    write_files,
    write_table,
    xml_record,
)
from tests.comparison import assert_rows

# Pairs of (XML record, expected origin). The origin is None for invalid records.
RECORDS = [
    (xml_record(origin="&#65;&#x42;&apos;"), "AB'"),
    (xml_record(origin="<![CDATA[<&>]]>"), "<&>"),
    (xml_record(origin="A<!-- note -->B"), "AB"),
    (xml_record().replace("<origin>AAA", '<origin kind="code"> A '), " A "),
    (xml_record().replace("<origin>AAA</origin>", "<origin/>"), ""),
    (xml_record().replace("<key>", "<origin>first</origin><key>"), "first"),
    (xml_record().replace("<key>", "<ORIGIN>other</ORIGIN><key>"), "AAA"),
    (xml_record(key="not a number"), "AAA"),
    (xml_record(origin=None, extra="<origin>nested</origin>"), None),
    (xml_record(origin="A&B"), None),
    (xml_record(remark="&nbsp;"), None),
    (xml_record(remark="<open>"), None),
    (xml_record(origin="\x01"), None),
    (xml_record(year=" 2005"), None),
    (xml_record().removesuffix("</rec>") + xml_record(), None),
    ("<rec></rec>", None),
]
DOCUMENTS = {
    "mixed é+%.xml": "<recs>\n"
    + "\n".join(text for text, _ in RECORDS)
    + "\n</recs>\n",
    "cut.xml": "<recs>" + xml_record() + xml_record().removesuffix("</rec>"),
    "rootless.xml": "\N{BYTE ORDER MARK}<recs>" + xml_record(),
    "empty.xml": "",
}
GOOD_ORIGINS = [origin for _, origin in RECORDS if origin is not None]


@pytest.fixture(params=["files", "table"])
def documents(request, tmp_path, monkeypatch):
    if request.param == "table":
        monkeypatch.setattr(xml_files, "LARGE_DOCUMENT_BYTES", 1000)
        return write_table(
            tmp_path, "documents", xml_files.DOCUMENT_TABLE_SCHEMA, DOCUMENTS.items()
        )
    request.getfixturevalue("tiny_splits")
    return write_files(tmp_path / "in", DOCUMENTS)


def test_validates_records_independently_in_malformed_files(spark, documents, out):
    valid_count = len(GOOD_ORIGINS)
    invalid_count = len(RECORDS) - len(GOOD_ORIGINS)
    assert_rows(
        jobs.xml_file_validation(spark, documents, out),
        [
            ("mixed é+%.xml", valid_count, invalid_count, True, -2 * valid_count),
            ("cut.xml", 1, 0, False, -2),
            ("rootless.xml", 1, 0, False, -2),
            ("empty.xml", 0, 0, False, 0),
        ],
    )


def test_numbers_valid_records_per_file_and_quarantines_invalid_records(
    spark, documents, tmp_path, out
):
    quarantine_dir = str(tmp_path / "quarantine")
    converted = jobs.xml_to_sequence(spark, documents, out, quarantine_dir)
    expected = [("mixed é+%.xml", i, origin) for i, origin in enumerate(GOOD_ORIGINS)]
    expected += [("cut.xml", 0, "AAA"), ("rootless.xml", 0, "AAA")]
    assert_rows(converted.select("file_name", "record_number", "origin"), expected)
    expected_errors = [
        ("mixed é+%.xml", "bad_record", text)
        for text, origin in RECORDS
        if origin is None
    ]
    expected_errors += [("cut.xml", "cut_off", None), ("rootless.xml", "cut_off", None)]
    assert_rows(
        spark.read.parquet(quarantine_dir).filter("file_name <> 'empty.xml'"),
        expected_errors,
    )


@pytest.mark.parametrize(
    ("ending", "pack"), [("gz", gzip.compress), ("bz2", bz2.compress)]
)
def test_reads_all_records_from_compressed_files(
    spark, tmp_path, out, tiny_splits, ending, pack
):
    records = "<recs>" + "".join(xml_record(key=str(i)) for i in range(200))
    xml_by_name = {
        "whole": f"{records}</recs>",
        "rootless": records,
        "cut": records[:-1],
    }
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}.{ending}": pack(text.encode()) for name, text in xml_by_name.items()},
    )
    assert_rows(
        jobs.xml_file_validation(spark, input_dir, out).drop("total_arr_delay"),
        [
            (f"whole.{ending}", 200, 0, True),
            (f"rootless.{ending}", 200, 0, False),
            (f"cut.{ending}", 199, 0, False),
        ],
    )


def test_decompression_error_fails_job(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"a.xml.gz": gzip.compress(xml_record().encode())[:-30]}
    )
    with pytest.raises(Py4JJavaError, match="EOFException"):
        jobs.xml_file_validation(spark, input_dir, out)


def test_distinguishes_same_named_files_in_different_directories(spark, tmp_path, out):
    write_files(
        tmp_path / "in put" / "d1", {"a.xml": f"<recs>{xml_record() * 2}</recs>"}
    )
    write_files(tmp_path / "in put" / "d2", {"a.xml": f"<recs>{xml_record()}<rec>"})
    pattern = f"{tmp_path}/in put/d*"
    report = jobs.xml_file_validation(spark, pattern, out)
    assert_rows(report, [("d1/a.xml", 2, 0, True, -4), ("d2/a.xml", 1, 0, False, -2)])
    converted = jobs.xml_to_sequence(spark, pattern, f"{out}-sequence", f"{out}-bad")
    assert_rows(
        converted.select("file_name", "record_number"),
        [("d1/a.xml", 0), ("d1/a.xml", 1), ("d2/a.xml", 0)],
    )
    assert_rows(
        xml_files.list_documents(spark, f"{tmp_path}/in put/d1/a.xml"), [("a.xml",)]
    )


def test_strict_conversion_fails_before_writing_output(spark, tmp_path, out):
    input_dir = write_files(tmp_path / "in", DOCUMENTS)
    with pytest.raises(jobs.BadRecordError, match="mixed"):
        jobs.xml_to_sequence(
            spark, input_dir, out, str(tmp_path / "quarantine"), strict=True
        )
    assert not Path(out).exists()


def test_tags_and_compression_are_configurable(spark, tmp_path, out):
    document = f"<all>{xml_record().replace('rec>', 'leg.v2>')}</all>"
    input_dir = write_files(tmp_path / "in", {"a.xml": document})
    quarantine_dir = str(tmp_path / "bad")
    converted = jobs.xml_to_sequence(
        spark, input_dir, out, quarantine_dir, "all", "leg.v2", "gzip", True
    )
    assert_rows(converted, [("a.xml", 0, 2005, 3, 7, 1, -2, 4, "AAA", "BBB", "QQ")])
    content = next(Path(out).glob("part-*")).read_bytes()
    assert content.startswith(b"SEQ") and b"GzipCodec" in content


def test_written_xml_is_well_formed_and_keyed_by_byte_offset(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["Year,é", flight_line(origin=" <&\x02 ", dest="")]}
    )
    jobs.text_to_xml(spark, input_dir, out)
    (root,) = [ElementTree.parse(part).getroot() for part in Path(out).glob("part-*")]
    assert (root.tag, [record.tag for record in root]) == ("recs", ["rec"])
    assert [child.tag for child in root[0]] == ["key", *xml_files.XML_TAG_TO_COLUMN]
    expected = ["8", "2005", "03", "07", "1", "0", "0", " <& ", None, "QQ"]
    assert [child.text for child in root[0]] == expected


def test_xml_without_records_is_still_well_formed(spark, tmp_path, out):
    assert jobs.text_to_xml(
        spark, write_files(tmp_path / "in", {"a.csv": ["Year"]}), out
    ).isEmpty()
    assert [
        ElementTree.parse(part).getroot().tag for part in Path(out).glob("part-*")
    ] == ["recs"]


def test_avro_schema_is_key_value_pair_with_null_key(spark, tmp_path, out):
    jobs.text_to_avro(
        spark, write_files(tmp_path / "in", {"a.csv": [flight_line()]}), out
    )
    header = next(Path(out).glob("part-*.avro")).read_bytes().decode("latin-1")
    schema, _ = json.JSONDecoder().raw_decode(header, header.index('{"type":"record"'))
    key, value = schema["fields"]
    assert key == {"name": "key", "type": "null"}
    assert value["type"]["fields"] == avro_files.RECORD_SCHEMA["fields"]


def test_avro_to_text_omits_carrier_and_writes_null_delays_as_na(spark, tmp_path, out):
    avro_dir = str(tmp_path / "avro")
    avro_files.write_delay_avro(
        make_flights_df(spark, [flight(arr_delay=None, dep_delay=4)]), avro_dir
    )
    jobs.avro_to_text(spark, avro_dir, out)
    assert read_output_lines(out) == ["2005,3,7,1,NA,4,AAA,BBB"]


def test_sequence_files_round_trip_edge_case_origins_and_large_keys(spark, out):
    origins = ["", " a ", 'a,"b"\\', "line\nbreak", "😀", None]
    records = delay_records(
        make_flights_df(spark, [flight(origin=origin) for origin in origins])
    )
    key = F.col("record_id") * 2**40
    sequence_files.write_delay_sequence(records, key, out, "snappy")
    expected = records.select(key.cast("string"), *DELAY_RECORD_SCHEMA).collect()
    assert_rows(sequence_files.read_delay_sequence(spark, out), expected)


def test_sequence_to_text_drops_keys(spark, tmp_path, out):
    records = make_flights_df(spark, [flight(arr_delay=8)])
    sequence_dir = str(tmp_path / "sequence")
    sequence_files.write_delay_sequence(records, F.lit("key"), sequence_dir)
    jobs.sequence_to_text(spark, sequence_dir, out)
    assert read_output_lines(out) == ["3,1,2005,7,8,0,AAA,BBB,QQ"]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("flight_year = 2005"),
        lambda df: df.withColumn("origin", F.trim("origin")),
        lambda df: df.withColumn("dep_delay", F.lit(1)),
    ],
)
def test_audit_fails_when_copy_differs_from_source(spark, spoil):
    source = make_flights_df(
        spark, [flight(), flight(origin="AAA "), flight(flight_year=2006)]
    )
    with pytest.raises(audits.AuditError):
        audits.audit_copies(source, {"faithful": source, "spoiled": spoil(source)})


def cache_count(spark):
    return spark._jsc.getPersistentRDDs().size()


def test_audit_computes_totals_without_rereading_files(
    spark, tmp_path, out, monkeypatch
):
    source_path = write_table(
        tmp_path, "flights", FLIGHT_TABLE_SCHEMA, [flight(record_id=1, arr_delay=3)]
    )
    original_audit_copies = audits.audit_copies
    initial_cache_count = cache_count(spark)

    def truncate_files_and_audit(records, copies):
        converted_files = [
            part for part in Path(out).glob("*/part-*") if part.parent.name != "text"
        ]
        for file in [Path(source_path), *converted_files]:
            file.write_bytes(b"")
        assert not any(df.storageLevel.useMemory for df in [records, *copies.values()])
        return original_audit_copies(records, copies)

    monkeypatch.setattr(audits, "audit_copies", truncate_files_and_audit)
    totals = jobs.format_conversion_audit(spark, source_path, out)
    assert_rows(
        totals,
        [(stage, 2005, 1, 3, 0, 1) for stage in ("xml", "sequence", "avro", "text")],
    )
    assert cache_count(spark) <= initial_cache_count


def test_audit_counts_rows_with_duplicate_ids_and_nulls(spark, tmp_path, out):
    flights = [flight(record_id=1, arr_delay=3)] * 2 + [
        flight(record_id=3, origin=None, arr_delay=None, dep_delay=5),
        flight(record_id=2, origin="NA"),
        flight(record_id=2, origin=""),
    ]
    totals = jobs.format_conversion_audit(
        spark, write_table(tmp_path, "flights", FLIGHT_TABLE_SCHEMA, flights), out
    )
    assert_rows(
        totals,
        [(stage, 2005, 5, 6, 5, 3) for stage in ("xml", "sequence", "avro", "text")],
    )


def test_failed_audit_releases_cached_data(spark, tmp_path, out):
    # XML cannot represent the injected control character, so these two routes become identical.
    flights = [flight(record_id=1), flight(record_id=2, origin="AAA\x01")]
    initial_cache_count = cache_count(spark)
    with pytest.raises(audits.AuditError):
        jobs.format_conversion_audit(
            spark, write_table(tmp_path, "flights", FLIGHT_TABLE_SCHEMA, flights), out
        )
    assert cache_count(spark) <= initial_cache_count


def test_splits_large_partition_into_multiple_xml_documents(spark, out):
    fields = {name: F.lit(flight()[name]) for name in DELAY_RECORD_SCHEMA}
    xml_files.write_delay_xml(
        spark.range(200_003, numPartitions=1).withColumns(fields), "id", out
    )
    documents = [part.read_text() for part in sorted(Path(out).glob("part-*"))]
    assert [document.count("<rec>") for document in documents] == [200_000, 3]
    assert all(document.rstrip().endswith("</recs>") for document in documents)
    assert len(ElementTree.fromstring(documents[1])) == 3
