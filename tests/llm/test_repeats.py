from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layover.llm import queries
from layover.llm.batches import sizes_to_offsets
from layover.llm.repeats import remove_repeats, with_repeated_spans
from layover.llm.run_index import RunIndex, build_suffix_array
from layover.llm.tables import read_table
from tests.llm.corpus import prose, texts, collect_sorted, with_conflicting_columns

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=30
).map(bytes)


def spans_by_brute_force(
    corpus: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        hash(data[i : i + length])
        for data in corpus
        for i in range(len(data) - length + 1)
    )
    spans = []
    for data in corpus:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def assert_spans(spans_df, rows, length):
    expected = spans_by_brute_force([(text or "").encode() for _, text in rows], length)
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)))
        for row in spans_df.collect()
    ]
    assert collect_sorted(actual) == collect_sorted(
        (*row, spans) for row, spans in zip(rows, expected)
    )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES)
def test_suffix_array_is_lexicographically_sorted(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SMALL_ALPHABET_BYTES, st.booleans()), min_size=1, max_size=4))
def test_matching_statistics_return_longest_repeat_at_each_position(entries):
    strings, repeated_flags = zip(*entries)
    index = RunIndex(
        np.frombuffer(b"".join(strings), np.uint8),
        sizes_to_offsets(list(map(len, strings))),
        np.array(repeated_flags),
    )
    counts = Counter()
    for data, is_repeated in entries:
        counts.update(
            [data[start:end] for end in range(len(data) + 1) for start in range(end)]
            * (1 + is_repeated)
        )
    expected = [
        sum(counts[data[start:end]] > 1 for end in range(start + 1, len(data) + 1))
        for data in strings
        for start in range(len(data) + 1)
    ]
    assert index.matching_statistics().tolist() == expected


def test_repetitive_text_has_few_runs():
    data = np.frombuffer((prose(1, 50) * 100).encode(), np.uint8)
    index = RunIndex(data, np.array([0, len(data)]), np.array([False]))
    assert len(index.run_starts) == len(index.end_samples) < len(data) / 100


def test_edge_case_spans_match_brute_force(spark):
    passage = prose("passage", 60, "ör")
    long_text = prose("long", 30_000)
    min_length_passage = prose("exact", 60)[:200]
    rows = [
        (1, f"{prose(1, 40)} {passage} {prose(2, 40)}"),
        (2, f"{passage} {prose(3, 50)} {passage}"),
        (3, None),
        (4, ""),
        (5, "a" * 201),
        (6, "b" * 200),
        (7, "xyz " * 5000),
        (8, f"<{min_length_passage}>"),
        (9, f"[{min_length_passage}]"),
        (10, f"({min_length_passage[:199]})"),
        (11, min_length_passage[:100]),
        (12, min_length_passage[100:]),
        (13, prose(13, 70)),
        (13, prose(13, 70)),
        (13, prose(14, 70)),
        (None, passage),
        (None, prose(15, 70)),
        (16, long_text + long_text[90_000:90_300]),
    ]
    spans_df = with_repeated_spans(with_conflicting_columns(texts(spark, rows)))
    assert_spans(spans_df, rows, 200)
    assert spans_df.columns.count("spans") == 1
    assert {(row.owner, row["odd.name"]) for row in spans_df.collect()} == {
        ("extra", "extra")
    }


@pytest.mark.parametrize("length", [9, 200])
def test_resplitting_skewed_anchors_preserves_all_matches(spark, written_plans, length):
    line = prose("line", 25)
    passage = prose("passage", 45)
    rows = [
        (n, f"{prose(n, 30)} {line} {prose(n % 25, 8)} {prose(-n, 30)} {passage} {n}")
        for n in range(1, 40)
    ]
    assert_spans(
        with_repeated_spans(texts(spark, rows), length, most_anchor_bytes=length),
        rows,
        length,
    )
    assert sum("locate(" in plan for plan in written_plans) >= 3


def test_remove_repeats_preserves_character_boundaries_and_clean_rows(spark):
    shared_passage = prose("shared", 60)
    # The characters on either side of the passage differ in only one of their two UTF-8 bytes.
    rows = [
        (1, f"one é{shared_passage}ä end"),
        (2, f"two ĩ{shared_passage}ö end"),
        (3, f" {shared_passage}\n"),
        (4, "clean"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(texts(spark, rows))
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(
        deduplicated_df.select("doc_id", "text", "spans")
    ) == collect_sorted(
        (*row, "extra") for row in [(1, "one  end"), (2, "two  end"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(texts(spark, [])).collect() == []


def test_report_matches_brute_force(spark, standard_tables):
    docs = read_table(spark, standard_tables, "documents").collect()
    corpus = [doc.text.encode() for doc in docs]
    expected = []
    for doc, data, spans in zip(docs, corpus, spans_by_brute_force(corpus, 200)):
        remaining_bytes = bytearray(data)
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        expected.append(
            (
                doc.doc_id,
                len(data),
                len(data) - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted(
        queries.repeated_passages(spark, standard_tables)
    ) == collect_sorted(expected)
