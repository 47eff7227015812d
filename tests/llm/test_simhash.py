from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from layover.llm import pigeonhole, queries
from layover.llm.components import with_component_id
from layover.llm.simhash import drop_near_duplicates, cluster_by_simhash
from layover.llm.tables import read_table, checkpoint_to_storage
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    reference_components,
    prose,
    table,
    texts,
    collect_sorted,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hash_bits)),
        2,
    )


def pairs_within_hamming_distance(
    fingerprints: list[int], distance: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= distance
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a chain with distant ends, hashes sharing their upper 32 bits, and outliers."""
    rng = random.Random(5)

    def flip_bits(value: int, num_bits: int, width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(width), num_bits))

    center = rng.getrandbits(64)
    prefix_base = rng.getrandbits(64)
    fingerprints = [flip_bits(center, rng.randint(0, 6)) for _ in range(200)]
    fingerprints += itertools.accumulate(
        range(40), lambda acc, _: flip_bits(acc, 4), initial=rng.getrandbits(64)
    )
    fingerprints += [flip_bits(prefix_base, rng.randint(2, 9), 32) for _ in range(150)]
    return sorted(
        {
            to_signed_int64(value)
            for value in fingerprints + [rng.getrandbits(64) for _ in range(100)]
        }
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, 4), (4, 3), (4, 2), (0, 4), (7, 4)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    fingerprints = clustered_fingerprints()
    edges = pigeonhole.link_by_hamming_distance(
        table(spark, zip(fingerprints), "node long"), distance, block_codes=16
    ).collect()
    actual = reference_components(
        len(fingerprints),
        [
            (fingerprints.index(node), fingerprints.index(target))
            for node, target in edges
        ],
    )
    assert actual == reference_components(
        len(fingerprints), pairs_within_hamming_distance(fingerprints, distance)
    )


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.partition_count(size, 4) for size in (0, 10**5, 10**7, 10**10)
    ] == [4, 4, 3, 2]


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(1)
    mask = 1 << 3 | 1 << 30 | 1 << 60
    fingerprints = [
        rng.getrandbits(63) & ~mask | mask * rng.getrandbits(1) for _ in range(500)
    ]
    count, correlations = pigeonhole.bit_correlations(
        table(spark, zip(fingerprints), "node long")
    )
    groups = pigeonhole.group_bits(correlations, 3)
    assert count == 500
    assert {3, 30, 60} <= set(groups[0])
    assert sorted(itertools.chain(*groups)) == list(range(64))


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 4, 50)) ** 3, axis=1
    )
    candidates = [
        candidate
        for candidate in itertools.product(range(-1, 3), repeat=3)
        if sum(candidate) == 4 - 3 + 1
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs, 4)):
        total_costs = {
            candidate: costs[range(3), np.add(candidate, 1), i].sum()
            for candidate in candidates
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_finds_connected_components_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(2).sample(range(60), 60)
    pairs = [
        *itertools.pairwise(path),
        *((node, 200) for node in range(100, 200)),
        (70, 71),
    ]
    edges = table(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, target long"
    )
    nodes = spark.range(201).select(
        F.col("id").alias("node"), F.col("id").alias("first_id")
    )
    actual = with_component_id(nodes, edges).select("node", "component_id")
    assert collect_sorted(actual) == collect_sorted(
        enumerate(reference_components(201, pairs))
    )


def test_assigns_fingerprints_and_clusters_to_edge_case_rows(spark):
    long_text = prose("long", 60_000)
    rows = [
        (1, None, 1),
        (2, "", 1),
        (3, " \t\v\n", 1),
        (4, "Two Words", 4),
        (5, "two\f\rwords ", 4),
        (6, "two words", 6),
        (7, "ÄRGER a b c d", 7),
        (8, "ärger a b c d", 8),
        (9, long_text, 9),
        (10, f"{long_text} more", 9),
        (11, "same row", 11),
        (11, "same row", 11),
        (None, "same row", 11),
        (None, "without any id", None),
    ]
    actual = cluster_by_simhash(
        with_conflicting_columns(texts(spark, [row[:2] for row in rows]))
    )
    assert collect_sorted(actual) == collect_sorted(
        (doc_id, to_signed_int64(reference_fingerprint(text)), cluster_id)
        for doc_id, text, cluster_id in rows
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    body = prose("body", 3000)
    rows = [(5, body), (3, f"{body} end"), (None, body)]
    rows += [(7, "x"), (7, "x"), (7, "y"), (8, None), (9, ""), (None, "z")]
    docs = with_conflicting_columns(texts(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated.select("doc_id", "text")) == collect_sorted(
        [rows[1], (7, "x"), (7, "y"), (8, None), (None, "z")]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(texts(spark, [])).collect() == []


def test_simhash_duplicates_matches_brute_force(spark, standard_tables):
    docs = sorted(read_table(spark, standard_tables, "documents").collect())
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    components = reference_components(
        len(docs), pairs_within_hamming_distance(fingerprints, 4)
    )
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root].doc_id)
        for doc, fingerprint, root in zip(docs, fingerprints, components)
    ]
    assert collect_sorted(
        queries.simhash_duplicates(spark, standard_tables)
    ) == collect_sorted(expected)


def test_probes_are_not_broadcast_without_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: 3)
    edges = pigeonhole.link_by_hamming_distance(
        checkpoint_to_storage(spark.range(2000).select(F.xxhash64("id").alias("node"))),
        4,
    )
    assert edges.collect() == []
    assert "isFinalPlan=true" in get_query_plan(
        edges
    ) and "BroadcastHashJoin Inner" not in get_query_plan(edges)


def test_deduplication_does_not_broadcast_document_keys(spark):
    deduplicated = drop_near_duplicates(
        texts(spark, [(doc_id, prose(doc_id, 20)) for doc_id in range(5)])
    )
    assert "Broadcast" not in get_query_plan(deduplicated)


def test_fingerprints_and_clusters_are_not_broadcast(spark):
    clusters = cluster_by_simhash(
        texts(spark, [(doc_id, prose(doc_id % 2, 20)) for doc_id in range(4)])
    )
    assert "Broadcast" not in get_query_plan(clusters)
    assert sorted(clusters.select("doc_id", "component_id").collect()) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
