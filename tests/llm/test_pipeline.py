from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from layover.llm.tables import checkpoint_to_storage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    prose,
    table,
    collect_sorted,
    with_conflicting_columns,
)

PASSAGE = prose("passage", 60)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: prose(n, 80, "ör" if n % 2 else "ka") for n in range(40)}
    body = prose("body", 3000)
    injected_texts = {
        40: None,
        41: "12345 !!!",
        42: clean_texts[0],
        43: body,
        44: f"{body} ka",
        45: f"{prose(45, 80)}\n{PASSAGE}",
        46: f"{PASSAGE}\t{prose(46, 80)}",
        47: PASSAGE,
        None: prose("no id", 80),
    }
    rows = [
        (n, text, "ör" if n % 2 else "ka", "a" if n < 20 else None, None)
        for n, text in clean_texts.items()
    ]
    rows += [rows[1], *((n, text, None, "b", 1) for n, text in injected_texts.items())]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    language_filtered, deduplicated, trimmed, mixed, packed = (
        result.collect() for result in results[1:]
    )

    def count_ids(records: list) -> Counter:
        return Counter(row[0] for row in records)

    assert count_ids(rows) - count_ids(language_filtered) == {40: 1, 41: 1}
    assert count_ids(language_filtered) - count_ids(deduplicated) == {
        1: 1,
        42: 1,
        44: 1,
    }
    expected_texts = {
        43: body,
        45: f"{prose(45, 80)}\n",
        46: f"\t{prose(46, 80)}",
        None: injected_texts[None],
    }
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | expected_texts
    updated_char_counts = {
        row.doc_id: row.n_chars for row in set(trimmed) - set(deduplicated)
    }
    assert updated_char_counts == {n: len(expected_texts[n]) for n in (45, 46)}
    assert set(mixed) <= set(trimmed)
    assert {count_ids(mixed)[n] for n in range(20)} == {2, 3}
    assert {count_ids(mixed)[n] for n in range(20, 40)} == {0, 1}
    assert count_ids([chunk for chunk in packed if chunk.start == 0]) == count_ids(
        mixed
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "ka", None, 0),
    (3, prose(3, 60), "ka", None, None),
    (3, prose(3, 60), "ka", None, None),
    (4, prose(4, 100_000), "ka", None, 1),
    (None, "no id", None, None, 5),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.identify_languages, [2, 3, 4, 5]),
        (corpus_pipeline.drop_near_duplicates, [0, 2, 4, 5]),
        (corpus_pipeline.cut_repeated_passages, [0, 1, 4, 5]),
        (corpus_pipeline.mix_sources, [0, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, stage, kept):
    result = stage(spark, table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA), "unused")
    assert collect_sorted(result) == collect_sorted(
        EDGE_CASE_ROWS[index] for index in kept
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
