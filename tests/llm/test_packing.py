from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layover.llm import packing, queries
from layover.llm.packing import (
    split_into_powers_of_two,
    assign_sequence_ids,
    tokenize_and_chunk,
    write_buckets,
)
from tests.llm.corpus import prose, texts, collect_sorted, with_conflicting_columns

ROWS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, "It's 42°C in Ørsted,\tİ said.  É ́x y\x1cz\x85ΟΔΟΣ 😀<|endoftext|>\x00"),
    (5, prose(5, 6000, "ör")),
    (6, "the same row"),
    (6, "the same row"),
    (None, "no id, and 2^3 ^ is made up"),
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(path: str, max_length: int):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_splits_sizes_into_powers_of_two():
    row_indices, lengths = split_into_powers_of_two(np.array([11, 1, 8, 29]), 8)
    assert row_indices.tolist() == [0, 0, 0, 1, 2, 3, 3, 3, 3, 3]
    assert lengths.tolist() == [8, 2, 1, 1, 8, 8, 8, 8, 4, 1]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    chunks = tokenize_and_chunk(
        with_conflicting_columns(texts(spark, ROWS)),
        tokenizer_path(name),
        end_id=2,
        longest=256,
    )
    assert collect_sorted(chunks) == collect_sorted(
        reference_chunks(tokenizer_path(name), 256)
    )


def test_word_cache_eviction_preserves_token_ids(spark, monkeypatch, configure):
    monkeypatch.setattr(packing, "KNOWN_WORD_BYTES", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    chunks = tokenize_and_chunk(
        texts(spark, ROWS).coalesce(1), tokenizer_path(), end_id=2
    )
    assert collect_sorted(chunks) == collect_sorted(
        reference_chunks(tokenizer_path(), 4096)
    )


def test_assigns_sequence_ids_in_length_bucket_order(spark):
    manifest = sorted(
        queries.sequence_manifest(texts(spark, ROWS)).collect(),
        key=lambda row: row.sequence_id,
    )
    expected = [
        (*chunk[:3], zlib.crc32(chunk[4]), chunk[3])
        for chunk in reference_chunks(tokenizer_path(), 4096)
    ]
    assert collect_sorted(row[:5] for row in manifest) == collect_sorted(expected)
    assert [(row.sequence_id, row.offset) for row in manifest] == [
        (sequence_id, 0) for sequence_id in range(len(expected))
    ]
    assert [row.length for row in manifest] == sorted(
        (chunk[2] for chunk in expected), reverse=True
    )


def test_write_buckets_partitions_output_by_length(spark, out):
    # The last byte is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a b c \xff").cast("string").alias("text")
    )
    write_buckets(tokenize_and_chunk(docs, tokenizer_path(), end_id=2), out)
    assert sorted(directory.name for directory in Path(out).glob("length=*")) == [
        "length=1",
        "length=4",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_sequence_ids(
            tokenize_and_chunk(texts(spark, []), tokenizer_path(), end_id=2)
        ).collect()
        == []
    )


def test_max_sequence_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(texts(spark, []), tokenizer_path(), end_id=2, longest=1000)
