"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

A document of 11 tokens is split into sequences of 8, 2 and 1. Sequences are bucketed by length,
and a trainer fills each batch from a single bucket. This needs no padding or truncation, and no
sequence crosses a document boundary.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layover.llm.batches import flatten_binary, sizes_to_offsets, slice_by_size
from layover.llm.tables import coalesce_to_size, checkpoint_to_storage
from layover.operators.ordering import (
    slice_by_partition,
    sort_by_range,
    with_row_number,
)

TOKEN_DTYPE = np.dtype("<u4")
BYTES_PER_BATCH = 1 << 22
WORDS_PER_CALL = 256
WORD_SEPARATOR = " ^ "
KNOWN_WORD_BYTES = 48 << 20
# Each task starts with an empty word cache, so small tasks would spend most of their time warming it.
TASK_BYTES = 128 << 20
CHUNK_SCHEMA = "start long, length long, doc_tokens long, ids binary"
# A tokenizer is assumed to ignore whitespace if encoding this whole and word by word gives the same ids.
WHITESPACE_TEST_TEXT = " It's  a\tprobe,\r\nof 12\v3\fwords . "


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )


def _to_list_array(
    sizes: Sequence[int], id_arrays: Sequence[np.ndarray]
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes), np.concatenate([np.empty(0, TOKEN_DTYPE), *id_arrays])
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    id_arrays = [_ids(tokenizer, text) for text in texts.to_pylist()]
    return _to_list_array([len(ids) for ids in id_arrays], id_arrays)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Encode each batch of words as one string, which halves the cost, then split on the separator token."""
    separator_ids = _ids(tokenizer, WORD_SEPARATOR)
    sizes = []
    id_arrays = []
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words[start : start + WORDS_PER_CALL]
        ids = _ids(tokenizer, WORD_SEPARATOR.join(batch.to_numpy(zero_copy_only=False)))
        separator_positions = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        )
        if len(separator_positions) == len(batch) - 1:
            sizes += (
                np.diff(separator_positions, prepend=-1, append=len(ids)) - 1
            ).tolist()
            id_arrays.append(np.delete(ids, separator_positions))
        else:
            per_word_ids = _encode_texts(tokenizer, batch)
            sizes += per_word_ids.value_lengths().to_pylist()
            id_arrays.append(per_word_ids.values.to_numpy())
    return _to_list_array(sizes, id_arrays)


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    full_text = pa.array([WHITESPACE_TEST_TEXT])
    words = pa.array(WHITESPACE_TEST_TEXT.split())
    return (
        _encode_texts(tokenizer, full_text).values
        == _encode_texts(tokenizer, words).values
    )


class _CachingWordEncoder:
    """Encoder that caches token ids per word. Equivalent to ``_encode_texts``, but several times faster."""

    def __init__(self, tokenizer: Tokenizer, text_type: pa.DataType):
        self._tokenizer = tokenizer
        self._words = pa.array([], text_type)
        self._ids = _encode_texts(tokenizer, self._words)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes > KNOWN_WORD_BYTES:
            # Evict the newer half of the cache, since the words seen first are the common ones.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_words(self._tokenizer, words.take(misses))]
        )
        return cache_indices

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        cache_indices = self._learn(words.dictionary)[words.indices.to_numpy()]
        token_lists = self._ids.take(cache_indices)
        return pa.LargeListArray.from_arrays(
            token_lists.offsets.take(word_lists.offsets), token_lists.values
        )


def _build_encoder(
    tokenizer_json: str, text_type: pa.DataType
) -> Callable[[pa.Array], pa.LargeListArray]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _ignores_whitespace(tokenizer):
        return _CachingWordEncoder(tokenizer, text_type)
    return functools.partial(_encode_texts, tokenizer)


def split_into_powers_of_two(
    sizes: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sizes into descending powers of two up to ``longest``. Return each chunk's row index and length."""
    powers = longest >> np.arange(longest.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    row_indices = np.repeat(np.arange(len(sizes)), counts.sum(1))
    return row_indices, np.repeat(np.tile(powers, len(sizes)), counts.ravel())


def _build_chunk_batch(
    doc_ids: pa.Array, token_lists: pa.LargeListArray, end_id: int, longest: int
) -> pa.RecordBatch:
    doc_offsets = token_lists.offsets.to_numpy()
    ids = np.insert(token_lists.values.to_numpy(), doc_offsets[1:], end_id)
    sizes = np.diff(doc_offsets) + 1
    row_indices, lengths = split_into_powers_of_two(sizes, longest)
    chunk_offsets = sizes_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(chunk_offsets * TOKEN_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "start": chunk_offsets[:-1] - sizes_to_offsets(sizes)[row_indices],
            "length": lengths,
            "doc_tokens": sizes[row_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(row_indices), buffers
            ).cast(pa.binary()),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the token ids into power-of-two chunks.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as little-endian
    unsigned 32-bit integers. The tokenizer file is read on the driver and sent to the tasks.

    A null or empty text produces one chunk containing only ``end_id``. Rows are processed
    independently, so duplicates are preserved and ``doc_id`` may be null. Other columns are
    ignored. Empty input produces an empty result.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError("longest must be a power of two")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json, batch["text"].type)
            for row_slice in slice_by_size(
                flatten_binary(batch["text"])[1], BYTES_PER_BATCH
            ):
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    end_id,
                    longest,
                )
        # Release the word cache's memory, since the worker is reused for other tasks.
        del encode
        pa.default_memory_pool().release_unused()

    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    texts = coalesce_to_size(docs, TASK_BYTES).select("doc_id", text)
    return texts.mapInArrow(
        tokenize_partition, f"doc_id {texts.dtypes[0][1]}, {CHUNK_SCHEMA}"
    )


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Assign each chunk its own ``sequence_id``, numbered consecutively from 0 across length buckets.

    Chunks are ordered by descending length, then by document and start. A bucket can span multiple
    tasks. Duplicate chunks get distinct ids. All other columns pass through.
    """
    unnumbered = chunks.drop("sequence_id")
    rows = checkpoint_to_storage(unnumbered).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie")
    )
    ordered = sort_by_range(
        rows, [F.desc("row.length"), "row.doc_id", "row.start", "tie"]
    )
    numbered = with_row_number(slice_by_partition(ordered), "position")
    return numbered.select("row.*", (F.col("position") - 1).alias("sequence_id"))


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write chunks as Parquet partitioned by ``length``, without assigning sequence ids or shuffling."""
    chunks.write.partitionBy("length").parquet(path)
