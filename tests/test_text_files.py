from __future__ import annotations

import gzip
import itertools
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from layover.jobs import text as jobs
from layover.sources import delimited, masters, offsets, text
from layover.sources.flights import classify_lines
from layover.sources.tables import is_table
from tests.builders import (
    flight_line,
    make_df,
    read_output_lines,
    write_files,
    write_table,
)
from tests.comparison import assert_rows

BOM = text.BYTE_ORDER_MARK
LINES = [f"línea {'😀' * (i % 9)}" if i % 5 else "" for i in range(60)] + ["x" * 900]


def with_offsets(file_name, lines, line_ending="\n"):
    byte_offsets = itertools.accumulate(
        (len((line + line_ending).encode()) for line in lines), initial=0
    )
    return [(file_name, offset, line) for offset, line in zip(byte_offsets, lines)]


def test_byte_offsets_are_independent_of_input_splits(spark, tmp_path, tiny_splits):
    files = {
        "plain 1+%.txt": LINES,
        "windows.txt": "\r\n".join(LINES),
        "marked.txt": [f"{BOM}first", "second"],
        "only-mark.txt": f"{BOM}alone",
        "packed.txt.gz": gzip.compress(b"a\n"),
        "empty.txt": "",
    }
    assert_rows(
        offsets.read_lines_with_offsets(spark, write_files(tmp_path, files)),
        with_offsets("plain 1+%.txt", LINES)
        + with_offsets("windows.txt", LINES, "\r\n")
        + with_offsets("marked.txt", files["marked.txt"])
        + [("only-mark.txt", 0, f"{BOM}alone"), ("packed.txt.gz", 0, "a")],
    )


def test_lines_are_numbered_across_files_in_name_order(spark, tmp_path, tiny_splits):
    input_dir = write_files(
        tmp_path, {"b é+.txt": LINES, "a.txt": ["one"], "c.txt": ["two", "three"]}
    )
    expected = [("a.txt", "one"), *(("b é+.txt", line) for line in LINES)]
    expected += [("c.txt", "two"), ("c.txt", "three")]
    numbered_df = text.read_numbered_lines(spark, input_dir).drop("received_at")
    assert_rows(
        numbered_df,
        [(line_number, *row) for line_number, row in enumerate(expected, start=1)],
    )
    ordered_rows = text.read_ordered_lines(spark, input_dir).collect()
    assert [row[1:] for row in sorted(ordered_rows)] == expected
    assert len({row.line_id for row in ordered_rows}) == len(expected)


def test_parquet_directory_is_read_as_table_regardless_of_name(spark, out):
    spark.sql("SELECT 'a.txt' AS file_name, 'text' AS line, 1 AS n").write.parquet(
        out, partitionBy="n"
    )
    for path in (out, f"{out}/n=*"):
        assert_rows(text.read_lines(spark, path), [("a.txt", "text")])


def test_parquet_is_detected_by_content_and_never_read_as_text(spark, tmp_path):
    table_path = write_table(tmp_path, "lines", {"line": "string"}, [("text",)])
    input_dir = write_files(
        tmp_path / "bare", {"000000_0": Path(table_path).read_bytes(), "empty": ""}
    )
    assert is_table(spark, input_dir)
    with pytest.raises(SparkRuntimeException, match="Parquet file lies among"):
        text.scan_blocks(spark, input_dir).collect()


def test_table_missing_required_columns_is_rejected(spark, out):
    spark.range(1).write.parquet(out)
    with pytest.raises(AnalysisException, match="`line` cannot be resolved"):
        text.read_lines(spark, out)


def test_existing_output_is_never_overwritten(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": ["kept"]})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.word_count(spark, input_dir, input_dir)
    assert (tmp_path / "a.txt").read_text() == "kept\n"


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.word_count, ["Gate\t1", "b12\t3", "gate\t2", "gate,\t1"]),
        (jobs.line_count, ["\t1", " gate, b12\t1", "Gate\t1", "b12\t2", "gate\t2"]),
        (jobs.alnum_line_count, ["b12\t2"]),
        (jobs.token_count, ["\t2", "Gate\t1", "b12\t3", "gate\t2", "gate,\t1"]),
    ],
)
def test_counts_are_written_as_tab_separated_pairs(spark, tmp_path, out, job, expected):
    files = {
        "a.txt": ["gate", "b12", "", " gate, b12"],
        "b.txt": ["gate", "Gate", "b12"],
    }
    job(spark, write_files(tmp_path / "in", files), out)
    assert sorted(read_output_lines(out)) == expected


def test_first_letter_counts_writes_letter_and_line_outputs(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"a.txt": ["taxi", "taxi", "Tower", "", "apron"]}
    )
    jobs.first_letter_counts(spark, input_dir, out)
    assert sorted(read_output_lines(f"{out}/letters")) == ["a\t1", "t\t3"]
    assert sorted(read_output_lines(f"{out}/lines")) == [
        "\t1",
        "Tower\t1",
        "apron\t1",
        "taxi\t2",
    ]


def test_token_count_accepts_custom_tokenizer(spark, tmp_path, out):
    input_dir = write_files(tmp_path / "in", {"a.txt": ["abab", "a", ""]})
    bigram_counts_df = jobs.token_count(
        spark, input_dir, out, lambda line: map("".join, itertools.pairwise(line))
    )
    assert_rows(bigram_counts_df, [("ab", 2), ("ba", 1)])


def test_key_values_are_split_on_first_tab(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": ["k\tv\tw", "all key", "\tv", ""]})
    expected = [("k", "v\tw"), ("all key", ""), ("", "v"), ("", "")]
    assert_rows(delimited.read_key_values(spark, input_dir), expected)


def test_delimited_files_are_parsed_with_declared_schema(spark, tmp_path):
    lines = ['1|"a |2.5|9000000000', "x||y|1.5", "3", "", "4|d|1|2" + "|" * 30_000]
    schema = {"a": "int", "b": "string", "c": "double", "d": "bigint"}
    assert_rows(
        delimited.read_delimited(
            spark, write_files(tmp_path, {"a.txt": lines}), schema, "|"
        ),
        [
            (1, '"a ', 2.5, 9 * 10**9),
            (None,) * 4,
            (3, None, None, None),
            (None,) * 4,
            (4, "d", 1.0, 2),
        ],
    )


def test_master_data_headers_are_dropped_at_any_position(spark, tmp_path):
    header = '"iata","airport","city","state","country","lat","long"'
    airport_lines = [
        '"AAA","Big, ""Old"" Field"," Town",,"",1.5,-2',
        header,
        '"iata","x",,,,,',
        header,
    ]
    carrier_lines = [
        '"QQ","Quick, Inc."',
        "Code,Description",
        '"Code","Description"',
        ",",
    ]
    assert_rows(
        masters.read_airports(
            spark, write_files(tmp_path / "a", {"a.csv": airport_lines})
        ),
        [
            (1, "AAA", 'Big, "Old" Field', " Town", None, None, 1.5, -2.0),
            (3, "iata", "x", *[None] * 5),
        ],
    )
    assert_rows(
        masters.read_carriers(
            spark, write_files(tmp_path / "c", {"c.csv": carrier_lines})
        ),
        [(1, "QQ", "Quick, Inc."), (3, "Code", "Description"), (4, None, None)],
    )


def test_partial_header_match_is_treated_as_data(spark, tmp_path):
    airports_df = masters.read_airports(
        spark, write_files(tmp_path, {"a.csv": ['"iata","airport","Town",,,1,2']})
    )
    assert_rows(
        airports_df.select("iata", "airport", "city"), [("iata", "airport", "Town")]
    )


def test_bom_prefixed_year_is_classified_as_bad_date_in_every_row(spark):
    lines_df = make_df(
        spark, {"line": "string"}, [(BOM + flight_line(),)] * 2
    ).coalesce(1)
    assert_rows(classify_lines(lines_df).select("line_class"), [("bad_date",)] * 2)
