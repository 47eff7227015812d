"""Exact top-k inner-product search with a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each index block stores one bitmap over its rows for every bit of every quantised attribute.
Query scores are summed directly on those bitmaps, 64 rows per machine word, and the top rows are
selected by scanning from the most significant slice down. Each pair of query block and index
block (a tile) is searched independently and emits only k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.batches import to_dense_matrix, positions_within_groups
from layover.llm.tables import checkpoint_to_storage
from layover.workspace import shuffle_partitions

# Below this magnitude, the sum or difference of two numbers fits in a long.
QUANTISATION_LIMIT = 2.0**62
# Bitmap words per slice in one batch of additions, kept small enough to fit in the CPU cache.
WORDS_PER_BATCH = 1 << 16
BLOCK_SCHEMA = "block long, ids binary, floors binary, slices binary"


def quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Return each ``vec_id`` with its ``levels``: floor(scale * x) for every component of ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A scaled
    magnitude of 2**62 or more raises an error. Other columns are ignored.
    """

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.lit("a vector has a component too large to quantise; use a smaller scale")
        )
        return F.when(F.abs(scaled) >= QUANTISATION_LIMIT, overflow_error).otherwise(
            F.floor(scaled)
        )

    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.transform("embedding", quantise).alias("levels")
    )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        np.uint64
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of each set bit, in order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    flags = np.unpackbits(
        bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little"
    )
    nonzero_idx, bit_idx = np.divmod(np.flatnonzero(flags), 64)
    return bitmap_idx[nonzero_idx], 64 * word_idx[nonzero_idx] + bit_idx


def _add_bit_sliced(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    """Add two bit-sliced numbers using ripple-carry addition, least significant slice first."""
    left, right = sorted([left, right], key=len, reverse=True)
    if not right:
        return left
    total = [left[0] ^ right[0]]
    carry = left[0] & right[0]
    for left_bits, right_bits in zip(left[1:], right[1:]):
        partial_sum = left_bits ^ right_bits
        total.append(partial_sum ^ carry)
        carry &= partial_sum
        carry |= left_bits & right_bits
    for left_bits in left[len(right) :]:
        total.append(left_bits ^ carry)
        carry &= left_bits
    return [*total, carry] if carry.any() else total


def _sum_terms(terms: list[np.ndarray]) -> list[np.ndarray]:
    """Sum bit-sliced numbers along the first axis of each slice by pairwise reduction."""
    total = []
    while count := len(terms[0]):
        half = count // 2
        if count % 2:
            total = _add_bit_sliced(total, [bits[-1] for bits in terms])
        terms = _add_bit_sliced(
            [bits[:half] for bits in terms], [bits[half : 2 * half] for bits in terms]
        )
    return total


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return each query's bit-sliced sum of |weight| * attribute over all attributes.

    ``slices`` is indexed by bit, attribute and word. For a negative weight, the attribute's
    complement is added, which equals subtraction up to an offset that is the same for every row.
    """
    num_attributes = slices.shape[1]
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    operand_idx = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = np.abs(weights)
    zero = np.zeros((len(weights), slices.shape[2]), np.uint64)
    total = []
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        is_set = magnitudes >> bit & 1
        selected_idx = np.sort(np.where(is_set, operand_idx, 2 * num_attributes))[
            :, : is_set.sum(1).max()
        ].T
        doubled = [zero, *total] if total else []
        total = _add_bit_sliced(
            doubled, _sum_terms([bits.take(selected_idx, axis=0) for bits in operands])
        )
    return total or [zero]


def select_top_k_rows(
    sums: list[np.ndarray], num_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's k largest sums, breaking ties by lowest row index."""
    candidates = np.tile(_pack_bitmaps(np.ones(num_rows, bool)), (len(sums[0]), 1))
    selected, remaining_slots = np.zeros_like(candidates), np.full(
        (len(candidates), 1), k
    )
    for bits in reversed(sums):
        higher = candidates & bits
        count = np.bitwise_count(higher).sum(1, np.int64, keepdims=True)
        all_fit = count <= remaining_slots
        selected = np.where(all_fit, selected | higher, selected)
        candidates = np.where(all_fit, candidates ^ higher, higher)
        remaining_slots -= count * all_fit
    # The remaining candidates are tied at the top-k boundary.
    query_idx, tied_rows = _find_set_bits(candidates)
    keep = (
        positions_within_groups(np.bincount(query_idx)) < remaining_slots[query_idx, 0]
    )
    return tuple(
        np.concatenate(parts)
        for parts in zip(_find_set_bits(selected), (query_idx[keep], tied_rows[keep]))
    )


def _assign_blocks(df: DataFrame, rows_per_block: int) -> tuple[Column, int]:
    """Return a block id column and block count that split a materialized table evenly, regardless of skew."""
    num_blocks = max(1, math.ceil(df.count() / rows_per_block))
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_blocks), num_blocks


def build_index(
    vectors: DataFrame, scale: float, block_rows: int = 16_384, path: str | None = None
) -> DataFrame:
    """Build the index of all valid vectors (see ``quantise_vectors``) as a table with one row per block."""

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        levels = to_dense_matrix(block["levels"].combine_chunks(), np.int64, 1)
        min_levels = levels.min(0)
        levels = (levels - min_levels).T
        bit_positions = range(max(1, int(levels.max()).bit_length()))
        slices = np.stack(
            [_pack_bitmaps(levels >> bit & 1 == 1) for bit in bit_positions]
        )
        arrays = {
            "ids": block["vec_id"].to_numpy(),
            "floors": min_levels,
            "slices": slices,
        }
        return pa.table(
            {"block": block["block"][:1]}
            | {name: [arr.tobytes()] for name, arr in arrays.items()}
        )

    quantised_vectors = checkpoint_to_storage(quantise_vectors(vectors, scale))
    block_id, _ = _assign_blocks(quantised_vectors, block_rows)
    blocks = (
        quantised_vectors.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(encode_block, BLOCK_SCHEMA)
    )
    return checkpoint_to_storage(blocks.withColumn("scale", F.lit(float(scale))), path)


def _search_block(
    block: dict, query_ids: np.ndarray, levels: pa.Array, k: int, exclude_self: bool
) -> pa.Table:
    ids = np.frombuffer(block["ids"], np.int64)
    min_levels = np.frombuffer(block["floors"], np.int64)
    slices = np.frombuffer(block["slices"], np.uint64).reshape(
        -1, len(min_levels), -(-len(ids) // 64)
    )
    batch_size = max(1, WORDS_PER_BATCH // slices[0].size)
    results = []
    for start in range(0, len(query_ids), batch_size):
        weights = to_dense_matrix(
            levels[start : start + batch_size], np.int64, len(min_levels)
        )[:, : len(min_levels)]
        sums = weighted_sums(slices, weights)
        query_idx, row_idx = select_top_k_rows(sums, len(ids), k + exclude_self)
        if exclude_self:
            not_self = query_ids[start + query_idx] != ids[row_idx]
            query_idx = query_idx[not_self]
            row_idx = row_idx[not_self]
        # Bit-sliced sums have arbitrary precision. Decode large ones as Python integers to avoid overflow.
        bound = np.abs(weights) @ (np.abs(min_levels) + 2.0 ** len(slices))
        dtype = np.int64 if bound.max() < QUANTISATION_LIMIT else object
        weights = weights.astype(dtype)
        scores = (
            weights @ min_levels
            + np.minimum(weights, 0).sum(1) * ((1 << len(slices)) - 1)
        )[query_idx]
        for shift, bits in enumerate(sums):
            scores += (
                bits.view(np.int64)[query_idx, row_idx // 64] >> row_idx % 64 & 1
            ).astype(dtype) << shift
        if dtype is object and not all(-(2**63) <= score < 2**63 for score in scores):
            raise OverflowError(
                "an inner product does not fit into a long; use a smaller scale"
            )
        scores = scores.astype(np.int64)
        results.append(
            pa.table(
                {
                    "query_id": query_ids[start + query_idx],
                    "vec_id": ids[row_idx],
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the k indexed vectors with the highest inner product for each query vector.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query gets
    fewer than k rows if the index has fewer, and the result is empty if either input is empty. Ties
    go to the smaller id. With ``exclude_self``, the vector with the query's id is excluded. Invalid
    queries (see ``quantise_vectors``) are dropped, and shorter vectors are zero-padded. Duplicate
    vectors in the index are ranked separately. Queries with the same id share one ranking, which may
    then have fewer than k rows. An error is raised if any of a block's top scores overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks, scale = index.agg(
        F.zeroifnull(F.max("block")) + 1, F.zeroifnull(F.max("scale"))
    ).first()
    quantised_queries = checkpoint_to_storage(
        quantise_vectors(queries, scale).distinct()
    )
    query_block_id, num_query_blocks = _assign_blocks(quantised_queries, block_queries)

    def explode_range(count: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
        )

    def search_tile(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(index_block) and len(query_block)):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
            )
        levels = query_block["levels"].combine_chunks()
        return _search_block(
            index_block.to_pylist()[0],
            query_block["vec_id"].to_numpy(),
            levels,
            k,
            exclude_self,
        )

    # Tiles are small but CPU-intensive, so Spark must not coalesce their partitions.
    tile_keys = ["block", "query_block"]
    num_partitions = min(
        num_blocks * num_query_blocks, shuffle_partitions(index.sparkSession)
    )
    index_tiles = index.withColumn(
        "query_block", explode_range(num_query_blocks)
    ).repartition(num_partitions, *tile_keys)
    query_tiles = (
        quantised_queries.withColumn("query_block", query_block_id)
        .withColumn("block", explode_range(num_blocks))
        .repartition(num_partitions, *tile_keys)
    )
    candidates = index_tiles.groupBy(*tile_keys).cogroup(
        query_tiles.groupBy(*tile_keys)
    )
    candidates = candidates.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
