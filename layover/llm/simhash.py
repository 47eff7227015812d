"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.batches import chunk_on_whitespace
from layover.llm.components import with_component_id
from layover.llm.pigeonhole import link_by_hamming_distance
from layover.llm.tables import checkpoint_to_storage

HASH_SEED = 42
BYTES_PER_BATCH = 1 << 18


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text in batches of bounded size."""
    carryover, has_full_shingle = [], False
    for chunk in chunk_on_whitespace(text, BYTES_PER_BATCH):
        words = carryover + chunk.lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        has_full_shingle |= len(words) >= shingle_words
        carryover = words[max(0, len(words) - shingle_words + 1) :]
    if carryover and not has_full_shingle:
        yield [b" ".join(carryover)]


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms one shingle; a null text or one with no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(texts: pa.Array) -> pa.Array:
        bit_counts = np.zeros((len(texts), 64), np.int64)
        shingle_counts = np.zeros((len(texts), 1), np.int64)
        for row, data in enumerate(texts):
            for shingles in _iter_shingle_batches(data.as_py() or b"", shingle_words):
                hashes = np.fromiter(
                    map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
                    "<u8",
                )
                bit_counts[row] += (
                    np.unpackbits(hashes.view(np.uint8))
                    .reshape(-1, 64)
                    .sum(0, np.uint32)
                )
                shingle_counts[row, 0] += len(hashes)
        return pa.array(np.packbits(2 * bit_counts > shingle_counts).view("<i8"))

    return F.arrow_udf(compute_simhash, "long")(text.cast("binary"))


def _cluster_fingerprints(
    fingerprints: DataFrame, row_id: Column, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest ``row_id`` in its connected component."""
    nodes = checkpoint_to_storage(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(row_id).alias("first_id")
        )
    )
    clusters = with_component_id(
        nodes, link_by_hamming_distance(nodes.select("node"), max_distance)
    )
    return clusters.select(
        F.col("node").alias("fingerprint"), "first_id", "component_id"
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Rows are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    No links are missed, and each distinct fingerprint is searched only once.

    Null and empty texts have fingerprint 0 and are linked like any others. Long texts are not
    truncated. Duplicate rows and ids are preserved. ``component_id`` is null only if every id in the
    cluster is null. Only ``doc_id`` and ``text`` are read. Empty input produces empty output.
    """
    fingerprints = checkpoint_to_storage(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    clusters = _cluster_fingerprints(fingerprints, F.col("doc_id"), max_distance)
    return fingerprints.join(clusters.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, with all its columns unchanged.

    The row with the smallest ``doc_id`` (nulls last) is kept. Ties are broken by a hash of the text
    and then by the other columns, so exact duplicates also reduce to one row.
    """
    key_columns = [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]
    fingerprints = checkpoint_to_storage(
        docs.select(
            "doc_id",
            *key_columns,
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    row_id = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "id_hash", "text_hash"
    )
    representatives = _cluster_fingerprints(fingerprints, row_id, max_distance).filter(
        F.col("first_id") == F.col("component_id")
    )
    representative_keys = representatives.select(
        "first_id.id_hash", "first_id.text_hash"
    )
    dedup_window = Window.partitionBy("id_hash", "text_hash").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        docs.select(*key_columns, F.struct("*").alias("row"))
        .join(representative_keys.hint("merge"), ["id_hash", "text_hash"], "left_semi")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .select("row.*")
    )
