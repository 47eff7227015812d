"""Exact substring deduplication with a sharded run-length index.

A *window* is any ``min_bytes`` consecutive bytes of a text, and its *anchor* (minimizer) is the
smallest n-gram hash inside it. Equal windows have equal anchors, so an index sharded by anchor finds
every repeat and each shard can be processed independently. The work is linear in the corpus size:

1. Split texts into *segments*, runs of windows that share an anchor. Only their hashes are shuffled.
2. Drop segments whose anchor is unique, as they cannot match. Extract each remaining segment once.
3. Build a ``RunIndex`` per shard, stream its matching statistics and record the long matches.
4. Join the matches back to every occurrence of the segment.

Boilerplate causes skew by giving one anchor many distinct segments. Those are treated as texts and
split recursively with longer n-grams, up to the full window, so that every shard's size is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import (
    flatten_binary,
    find_group_boundaries,
    positions_within_groups,
    slice_by_size,
    rebatch_by_group,
)
from layover.llm.run_index import RunIndex
from layover.llm.tables import interim, checkpoint_to_storage
from layover.workspace import shuffle_partitions

ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 18
# Number of windows hashed at once, small enough to fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 14
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Texts and segments are each identified by a composite key of two hashes.
TEXT_KEY = ["owner", "owner_digest"]
PIECE_KEY = ["anchor", "digest"]
SPANS_TYPE = "array<struct<start: long, end: long>>"


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive bytes."""
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        mixed = hashes[:-step] * HASH_MULTIPLIER
        mixed ^= mixed >> 29
        hashes = mixed + hashes[step:]
        width = width + step
    return (hashes * HASH_MULTIPLIER).view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end and anchor, and whether the anchor repeats within it.

    Every text must be at least one window long.
    """
    ngrams_per_window = window_size - ngram_size + 1
    change_points = []
    anchors = []
    previous_anchor = None
    anchor_repeats = np.zeros(len(data), bool)
    for start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        hashes = _hash_ngrams(
            data[start : start + WINDOWS_PER_BATCH + window_size], ngram_size
        )
        min_hashes = _sliding_minimum(hashes, ngrams_per_window)
        unchanged = min_hashes[1:] == min_hashes[:-1]
        # If the anchor slides out of the window but the minimum is unchanged, it must occur again.
        anchor_repeats[start : start + len(unchanged)] = unchanged & (
            hashes[: len(unchanged)] == min_hashes[:-1]
        )
        batch_changes = np.flatnonzero(
            np.concatenate([[min_hashes[0] != previous_anchor], ~unchanged])
        )
        change_points.append(start + batch_changes)
        anchors.append(min_hashes[batch_changes])
        previous_anchor = min_hashes[-1]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    stops = offsets[1:] - window_size + 1
    bounds = np.sort(np.concatenate([change_points, offsets[:-1], stops]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    part_counts = np.where(
        bounds[:-1] < stops[text_indices], -(-np.diff(bounds) // ngrams_per_window), 0
    )
    starts = np.repeat(
        bounds[:-1], part_counts
    ) + ngrams_per_window * positions_within_groups(part_counts)
    ends = (
        np.minimum(starts + ngrams_per_window, np.repeat(bounds[1:], part_counts))
        + window_size
        - 1
    )
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return (
        np.repeat(text_indices, part_counts),
        starts,
        ends,
        anchors,
        np.logical_or.reduceat(anchor_repeats, starts),
    )


def _locate_candidate_segments(
    texts: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data, offsets = flatten_binary(batch["bytes"])
            rows, starts, ends, anchors, anchor_repeats = _split_by_anchor(
                data, offsets, window_size, ngram_size
            )
            segments = map(
                memoryview(data).__getitem__,
                map(slice, memoryview(starts), memoryview(ends)),
            )
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(rows)
            )
            columns = {name: batch[name].take(rows) for name in [*TEXT_KEY, "copies"]}
            columns |= {"anchor": anchors, "digest": digests.view(np.int64)}
            columns |= {
                "offset": starts - offsets[rows],
                "size": ends - starts,
                "twice": anchor_repeats,
            }
            yield pa.record_batch(columns)

    long_fields = ", ".join(
        f"{name} long" for name in [*TEXT_KEY, "copies", *PIECE_KEY, "offset", "size"]
    )
    with interim(
        texts.mapInArrow(locate_segments, f"{long_fields}, twice boolean")
    ) as locations:
        occurrences = F.sum(F.col("copies") + F.col("twice").cast("long")).alias(
            "sightings"
        )
        repeated_anchors = checkpoint_to_storage(
            locations.groupBy("anchor")
            .agg(occurrences)
            .filter("sightings > 1")
            .select("anchor")
        )
        return checkpoint_to_storage(
            locations.drop("twice").join(repeated_anchors, "anchor", "left_semi")
        )


def _extract_distinct_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct segment's bytes, read from one of its locations, and its occurrence count."""
    first_location = [
        F.first(name).alias(name) for name in [*TEXT_KEY, "offset", "size"]
    ]
    requests = (
        locations.groupBy(*PIECE_KEY)
        .agg(F.sum("copies").alias("copies"), *first_location)
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_list(F.struct(*PIECE_KEY, "copies", "offset", "size")).alias(
                "wanted"
            )
        )
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in TEXT_KEY])
            rows = np.unique(keys, axis=0, return_index=True)[1]
            data, offsets = flatten_binary(batch["bytes"])
            segment_lists = batch["wanted"].take(rows)
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            starts = (
                np.repeat(offsets[rows], segment_lists.value_lengths())
                + segments["offset"].to_numpy()
            )
            ends = starts + segments["size"].to_numpy()
            contents = (
                data[start:end].tobytes()
                for start, end in zip(memoryview(starts), memoryview(ends))
            )
            yield segments.select([*PIECE_KEY, "copies"]).append_column(
                "bytes", pa.array(contents, pa.binary())
            )

    source_texts = texts.drop("copies").join(checkpoint_to_storage(requests), TEXT_KEY)
    return source_texts.mapInArrow(
        extract_segments, "anchor long, digest long, copies long, bytes binary"
    )


def _find_shard_matches(segments: DataFrame, window_size: int) -> DataFrame:
    """Find the spans of each segment in which every window also occurs elsewhere in its shard."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor"]):
            batch = batch.take(find_group_boundaries(batch, PIECE_KEY)[:-1])
            bounds = find_group_boundaries(batch, ["anchor"])
            for anchor_slice in slice_by_size(
                flatten_binary(batch["bytes"])[1][bounds], SHARD_BYTES
            ):
                shard = batch[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
                index = RunIndex(
                    *flatten_binary(shard["bytes"]), shard["copies"].to_numpy() > 1
                )
                rows, starts, ends = index.long_matches(window_size)
                keys = {name: shard[name].take(rows) for name in PIECE_KEY}
                yield pa.record_batch(keys | {"start": starts, "end": ends})

    partitioned = segments.repartition(
        shuffle_partitions(segments.sparkSession), "anchor"
    )
    return partitioned.sortWithinPartitions(*PIECE_KEY).mapInArrow(
        find_matches, "anchor long, digest long, start long, end long"
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, ngram_size: int, most_anchor_bytes: int
) -> DataFrame:
    """Find the spans of each text in which every window is repeated. Each window is in at most one span."""
    locations = _locate_candidate_segments(texts, window_size, ngram_size)
    with interim(_extract_distinct_segments(texts, locations)) as segments:
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("load")
        )
        skewed_anchors = checkpoint_to_storage(
            anchor_sizes.filter(F.col("load") > most_anchor_bytes).select("anchor")
        )
        if ngram_size == window_size or skewed_anchors.isEmpty():
            matches = _find_shard_matches(segments, window_size)
        else:
            skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi").toDF(
                *TEXT_KEY, "copies", "bytes"
            )
            next_ngram_size = window_size + 1 - math.isqrt(window_size - ngram_size + 1)
            matches = _find_shard_matches(
                segments.join(skewed_anchors, "anchor", "left_anti"), window_size
            )
            matches = matches.union(
                _find_repeated_spans(
                    checkpoint_to_storage(skewed_segments),
                    window_size,
                    next_ngram_size,
                    most_anchor_bytes,
                )
            )
        absolute_bounds = [
            (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
        ]
        return checkpoint_to_storage(
            locations.join(matches, PIECE_KEY).select(*TEXT_KEY, *absolute_bounds)
        )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that are adjacent or overlap. No span may be nested inside another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    last_index = F.size(spans) - 1
    last_spans = F.filter(
        spans,
        lambda span, i: (i == last_index) | (F.get(spans, i + 1).start > span.end),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: F.struct(first.start, last.end)
    ).cast(SPANS_TYPE)


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, most_anchor_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``spans``: the sorted, maximal byte ranges of ``text`` covered by repeated substrings.

    A substring is repeated if it is ``min_bytes`` UTF-8 bytes long and also occurs at another
    position in any row. All occurrences are marked, including overlapping ones, and matches never
    cross texts. A span's ``start`` is zero-based and its ``end`` is exclusive. ``most_anchor_bytes``
    is the size above which an anchor's segments are split again; it does not affect the result.

    Every row is returned. Null, empty and short texts have no spans. Duplicate rows count as
    repeats, and ``doc_id`` may be duplicated or null. Long texts are not truncated. Other columns
    pass through, but an existing ``spans`` column is replaced. Empty input produces empty output.
    """
    if not (1 <= min_bytes <= SHARD_BYTES and 1 <= most_anchor_bytes <= SHARD_BYTES):
        raise ValueError(
            f"min_bytes and most_anchor_bytes must be from 1 to {SHARD_BYTES}"
        )
    keys = [
        F.xxhash64(column).alias(name)
        for column, name in zip(["doc_id", "text"], TEXT_KEY)
    ]
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        *keys,
        F.lit(1).cast("long").alias("copies"),
        F.col("text").cast("binary").alias("bytes"),
    )
    spans_by_text = (
        _find_repeated_spans(
            texts, min_bytes, min(ANCHOR_BYTES, (min_bytes + 1) // 2), most_anchor_bytes
        )
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches"))
        .select(*TEXT_KEY, _merge_spans(F.col("stretches")).alias("spans"))
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "spans"
    ]
    return (
        docs.select(*keys, F.struct("*").alias("row"))
        .join(checkpoint_to_storage(spans_by_text), TEXT_KEY, "left")
        .select(
            *passthrough_columns,
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        )
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed, or null if the text is null.

    A span may split a multibyte character. With ``whole_characters``, its leftover bytes are removed too.
    """

    def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        cleaned_texts = [
            (
                remove_from_text(data.as_py(), text_spans.as_py())
                if data.is_valid
                else None
            )
            for data, text_spans in pairs
        ]
        return pa.array(cleaned_texts, pa.binary())

    text_bytes = text.cast("binary")
    return F.coalesce(
        F.arrow_udf(remove_from_batch, "binary")(
            F.when(F.size(spans) > 0, text_bytes), spans
        ),
        text_bytes,
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove all repeated substrings from ``text`` and drop rows left with only whitespace.

    If present, ``n_chars`` is recomputed for shortened texts. Rows without repeats are unchanged,
    including those with null or empty text, as are all other columns regardless of their names.
    See ``with_repeated_spans`` for the definition of a repeat.
    """
    passthrough_columns = F.struct("*").dropFields("text").alias("others")
    with_spans = with_repeated_spans(
        docs.select("doc_id", "text", passthrough_columns), min_bytes
    )
    cleaned_text = remove_spans(
        F.col("text"), F.col("spans"), whole_characters=True
    ).cast("string")
    # Use a generator so Spark does not evaluate the UDF twice, for the filter and for the projection.
    cleaned_docs = with_spans.select(
        "others", "spans", F.explode(F.array(cleaned_text)).alias("text")
    )
    is_unchanged = F.size("spans") == 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    return cleaned_docs.filter(is_unchanged | F.col("text").rlike(r"\S")).select(
        *(column.alias(name) for name, column in columns.items())
    )
