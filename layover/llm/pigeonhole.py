"""An exact Hamming-distance join of 64-bit codes using the generalised pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to d - m + 1.
Two codes within distance d are then within the threshold in at least one partition (Qin et al.,
2018). Any such allocation is valid, so each code uses the one with the fewest estimated candidates:
-1 skips a partition where its value is common, at the cost of a larger search radius in another.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import to_dense_matrix
from layover.llm.components import LINK_SCHEMA, contract_to_stars
from layover.llm.tables import checkpoint_to_storage

CODE_BITS = 64
# Values are counted in fields of at most this many bits to limit the histogram size.
FIELD_BITS = 16
MAX_RADIUS = 2
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
BLOCK_CODES = 256
CODES_PER_BATCH = 2048


def bit_correlations(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes in ``node`` and the absolute correlation matrix of their bits."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((CODE_BITS + 1, CODE_BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), CODE_BITS + 1))
            bits[:, :CODE_BITS] = (
                batch["node"].to_numpy()[:, None] >> np.arange(CODE_BITS) & 1
            )
            pair_counts += bits.T @ bits
        yield pa.record_batch({"counts": [pair_counts.ravel()]})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [
            to_dense_matrix(batch["counts"], np.float64).sum(0) for batch in batches
        ]
        yield pa.record_batch({"counts": [sum(sums, np.zeros((CODE_BITS + 1) ** 2))]})

    schema = "counts array<double>"
    total = (
        codes.mapInArrow(count_cooccurrences, schema)
        .repartition(1)
        .mapInArrow(merge_counts, schema)
        .first()
    )
    pair_counts = (
        np.reshape(total.counts, (CODE_BITS + 1, -1))
        if total
        else np.zeros((CODE_BITS + 1, CODE_BITS + 1))
    )
    count = int(pair_counts[CODE_BITS, CODE_BITS])
    joint_probs = pair_counts[:CODE_BITS, :CODE_BITS] / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return count, np.divide(
        np.abs(covariance),
        std_products,
        out=np.zeros_like(std_products),
        where=std_products > 0,
    )


def partition_count(num_codes: int, max_distance: int) -> int:
    """Choose the number of bit partitions, aiming for about one code per value subject to ``MAX_RADIUS``."""
    width = math.log2(max(num_codes, 1 << FIELD_BITS))
    return max(
        2, round(CODE_BITS / width), math.ceil((max_distance + 1) / (MAX_RADIUS + 1))
    )


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Partition the bits evenly, grouping correlated bits so that skew affects few partitions."""
    off_diagonal = correlations - np.diag(correlations.diagonal())
    unassigned, groups = list(range(CODE_BITS)), []
    for remaining in range(num_partitions, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(off_diagonal[np.ix_(unassigned, unassigned)].max(1).argmax())
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(off_diagonal[np.ix_(unassigned, group)].sum(1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds by dynamic programming, as a matrix of codes by partitions.

    ``costs[partition, threshold + 1, code]`` is the cost of searching that partition up to that threshold.
    """
    num_partitions, num_options, num_codes = costs.shape
    budget = max_distance + 1
    min_costs = np.full((budget + 1, num_codes), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs:
        option_costs = np.full((num_options, budget + 1, num_codes), np.inf)
        for option in range(min(num_options, budget + 1)):
            option_costs[option, option:] = (
                min_costs[: budget + 1 - option] + partition_costs[option]
            )
        choices.append(option_costs.argmin(0))
        min_costs = option_costs.min(0)
    thresholds = np.empty((num_codes, num_partitions), np.int64)
    remaining = np.full(num_codes, budget)
    for partition in reversed(range(num_partitions)):
        chosen = choices[partition][remaining, np.arange(num_codes)]
        thresholds[:, partition], remaining = chosen - 1, remaining - chosen
    return thresholds


class CandidateEstimator:
    """Estimate the number of candidates near a value in each partition, using histograms of all codes.

    The count is exact for single-field partitions. Multiple fields are assumed to be independent.
    """

    def __init__(self, keyed_codes: DataFrame, widths: Sequence[int], count: int):
        self.widths, self.count = widths, count
        self.fields = [
            (partition, shift)
            for partition, width in enumerate(widths)
            for shift in range(0, width, FIELD_BITS)
        ]
        values = [
            F.shiftright(F.col("keys")[partition], shift) % (1 << FIELD_BITS)
            for partition, shift in self.fields
        ]
        histogram = (
            keyed_codes.select(F.posexplode(F.array(*values)))
            .groupBy("pos", "col")
            .count()
            .toArrow()
        )
        field, value, code_counts = (column.to_numpy() for column in histogram.columns)
        # shares[distance, field, value]: the fraction of codes at exactly that distance from the value.
        self.shares = np.zeros(
            (MAX_RADIUS + 1, len(self.fields), 1 << FIELD_BITS), np.float32
        )
        self.shares[0, field, value] = code_counts / max(count, 1)
        for bit in range(FIELD_BITS):
            self.shares[1:] += self.shares[:-1].take(
                np.arange(1 << FIELD_BITS) ^ (1 << bit), axis=2
            )

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each threshold's probe and candidate cost, in the layout ``allocate_thresholds`` expects."""
        radii = range(MAX_RADIUS + 1)
        candidates = np.zeros((len(self.widths), len(radii), len(keys)))
        candidates[:, 0] = self.count
        for field, (partition, shift) in enumerate(self.fields):
            probs = self.shares[
                :, field, (keys[:, partition] >> shift) % (1 << FIELD_BITS)
            ]
            candidates[partition] = [
                (candidates[partition, : radius + 1] * probs[radius::-1]).sum(0)
                for radius in radii
            ]
        probes = np.array(
            [[math.comb(width, radius) for radius in radii] for width in self.widths]
        )
        return np.pad(
            np.cumsum(candidates + PROBE_COST * probes[:, :, None], axis=1),
            [(0, 0), (1, 0), (0, 0)],
        )


def _key(bits: Sequence[int]) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(shiftright(node, {bit}) & 1, {pos})"
            for pos, bit in enumerate(bits)
        )
    )


def _bit_flip_masks(width: int, count: int) -> np.ndarray:
    bit_combinations = itertools.combinations(range(width), count)
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _generate_probes(
    keyed_codes: DataFrame, estimator: CandidateEstimator, max_distance: int
) -> DataFrame:
    """Return the buckets to probe for each code, covering all values within its thresholds."""
    num_partitions = len(estimator.widths)

    def enumerate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_radii = itertools.product(
            enumerate(estimator.widths), range(MAX_RADIUS + 1)
        )
        flip_masks = {
            (partition, radius): _bit_flip_masks(width, radius)
            for (partition, width), radius in partition_radii
        }
        for batch in batches:
            for start in range(0, len(batch), CODES_PER_BATCH):
                sub_batch = batch.slice(start, CODES_PER_BATCH)
                codes = sub_batch["node"].to_numpy()
                keys = to_dense_matrix(sub_batch["keys"], np.int64)
                thresholds = allocate_thresholds(estimator.costs(keys), max_distance)
                for (partition, radius), masks in flip_masks.items():
                    should_probe = thresholds[:, partition] >= radius
                    buckets = (
                        keys[should_probe, partition, None] ^ masks
                    ).ravel() * num_partitions + partition
                    yield pa.record_batch(
                        {
                            "node": np.repeat(codes[should_probe], len(masks)),
                            "bucket": buckets,
                        }
                    )

    return keyed_codes.mapInArrow(enumerate_buckets, "node long, bucket long")


def _assign_tiles(
    df: DataFrame, skewed_buckets: DataFrame, band_col: str, other: str
) -> DataFrame:
    """Salt skewed buckets: hash each row to one band and replicate it for every band of the other join side."""
    num_bands = F.coalesce("bands", F.lit(1))
    return df.join(skewed_buckets, "bucket", "left").select(
        "node",
        "bucket",
        F.pmod(F.xxhash64("node"), num_bands).alias(band_col),
        F.explode(F.sequence(F.lit(0), num_bands - 1)).alias(other),
    )


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = batch["near"]
        yield contract_to_stars(
            np.repeat(batch["node"].to_numpy(), matches.value_lengths()),
            matches.flatten().to_numpy(),
        )


def link_by_hamming_distance(
    codes: DataFrame, max_distance: int, block_codes: int = BLOCK_CODES
) -> DataFrame:
    """Link the distinct codes in ``node`` into the connected components of all pairs within ``max_distance``.

    Skewed buckets are split into tiles of about ``block_codes`` codes per side, and verified pairs
    are contracted to star graphs in the task that finds them.
    """
    if not 0 <= max_distance < CODE_BITS:
        raise ValueError(f"max_distance must be from 0 to {CODE_BITS - 1}")
    count, correlations = bit_correlations(codes)
    groups = group_bits(correlations, partition_count(count, max_distance))
    keyed_codes = codes.select("node", F.array(*map(_key, groups)).alias("keys"))
    estimator = CandidateEstimator(keyed_codes, [len(bits) for bits in groups], count)

    bucket = F.col("col") * len(groups) + F.col("pos")
    entries = keyed_codes.select("node", F.posexplode("keys")).select(
        "node", bucket.alias("bucket")
    )
    band_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_codes).alias("bands")
    )
    skewed_buckets = checkpoint_to_storage(band_counts.filter(F.col("bands") > 1))
    tile_keys = ["bucket", "entry_band", "probe_band"]
    blocks = _assign_tiles(entries, skewed_buckets, "entry_band", "probe_band").groupBy(
        *tile_keys
    )
    probes = _assign_tiles(
        _generate_probes(keyed_codes, estimator, max_distance),
        skewed_buckets,
        "probe_band",
        "entry_band",
    )

    def is_match(other: Column) -> Column:
        return (other < F.col("node")) & (
            F.bit_count(other.bitwiseXOR(F.col("node"))) <= max_distance
        )

    # Force a sort-merge join: Spark estimates the probes to be as small as their input and would broadcast them.
    return (
        probes.join(
            blocks.agg(F.collect_list("node").alias("block")).hint("merge"), tile_keys
        )
        .filter(F.exists("block", is_match))
        .select("node", F.filter("block", is_match).alias("near"))
        .mapInArrow(_contract_batches_to_stars, LINK_SCHEMA)
    )
