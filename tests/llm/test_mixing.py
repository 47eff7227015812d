from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from layover.llm import queries
from layover.llm.mixing import (
    round_robin_weights,
    mix_corpus,
    compute_mix_thresholds,
    weights_by_name,
    with_copies,
    count_document_words,
)
from layover.llm.tables import read_table
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    uses_python_workers,
    table,
    collect_sorted,
    with_conflicting_columns,
)

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"
DOCUMENT_TEXT_SCHEMA = "doc_id long, source string, text string"


def reference_allocation(sizes: dict, weights: dict, total: float) -> dict:
    """Cap each source's target at three epochs and redistribute the excess until all targets fit."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (total - sum(capped_targets.values())) / sum(uncapped_weights.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_redistributes_excess_budget_from_small_sources(spark):
    rows = [
        (1, "B", 10),
        (2, "a", 100),
        (3, "b", 890),
        (4, "é", 0),
        (5, None, 1000),
        (6, None, None),
    ]
    thresholds = compute_mix_thresholds(
        table(spark, rows, DOCUMENT_SIZE_SCHEMA), round_robin_weights([5, 2, 1])
    )
    expected = {"B": 30, "a": 300, "b": 1670 / 3, "é": 0, None: 3340 / 3}
    assert {row.source: row.target for row in thresholds.collect()} == pytest.approx(
        expected
    )


def test_mixes_meet_targets_and_are_nested_across_budgets(spark):
    id_col = F.col("id")
    source_col = F.when(id_col % 3 == 0, "hot").when(
        id_col % 7 > 0, (id_col % 7).cast("string")
    )
    doc_sizes = spark.range(60_000).select(
        id_col.alias("doc_id"), source_col.alias("source"), (id_col % 11).alias("size")
    )
    thresholds = compute_mix_thresholds(
        doc_sizes,
        weights_by_name({"hot": 2, None: 4, "1": 0}, otherwise=1),
        [0, 0.2, 0.21, 1, 9],
    )
    mixed_pdf = (
        with_copies(doc_sizes, thresholds)
        .toArrow()
        .to_pandas()
        .fillna({"source": "null"})
    )
    groups = mixed_pdf.assign(taken=mixed_pdf["size"] * mixed_pdf.copies).groupby(
        ["budget", "source"]
    )
    assert (groups.taken.sum() - groups.target.first()).abs().max() <= 5
    assert groups.target.first()[1.0].sum() == pytest.approx(
        mixed_pdf[mixed_pdf.budget == 1]["size"].sum()
    )
    copies = mixed_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies.diff(axis=1).fillna(0) >= 0).all(axis=None)
    assert (set(copies[0]), set(copies[9])) == ({0}, {0, 3})


def test_counts_words_in_full_text(spark):
    rows = [
        (1, "s", None),
        (2, "s", ""),
        (3, "s", " a\tb\vc\fd\r\n"),
        (4, "s", "a b\x1fc"),
        (5, "s", "w " * 10**5),
    ]
    assert dict(
        count_document_words(table(spark, rows, DOCUMENT_TEXT_SCHEMA))
        .drop("source")
        .collect()
    ) == {1: 0, 2: 0, 3: 4, 4: 1, 5: 10**5}


def test_upsamples_edge_case_rows_unchanged(spark):
    selected_rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, "c"),
        (2, None, None),
        (3, None, ""),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*selected_rows, (4, "unwanted", "v w x y z"), (5, "wordless", " ")],
            DOCUMENT_TEXT_SCHEMA,
        )
    )
    mixed_df = mix_corpus(docs, weights_by_name({None: 1, "wordless": 1}))
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted(
        mixed_df.select("doc_id", "source", "text", "copies")
    ) == collect_sorted((*row, "extra") for row in 2 * selected_rows)


def test_empty_texts_are_not_upsampled_more_than_others(spark):
    docs = table(
        spark,
        [(0, "small", "one"), *((n, "small", "") for n in range(1, 50))],
        DOCUMENT_TEXT_SCHEMA,
    )
    counts = (
        mix_corpus(docs, round_robin_weights([1]), budget=10).groupBy("doc_id").count()
    )
    assert collect_sorted(counts) == collect_sorted((n, 3) for n in range(50))


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_corpus(
            table(spark, [], DOCUMENT_TEXT_SCHEMA), round_robin_weights([1])
        ).collect()
        == []
    )


def test_report_respects_source_weights_without_python_workers(
    spark, standard_tables, written_plans, configure
):
    report = queries.source_mix(spark, standard_tables)
    assert not uses_python_workers([*written_plans, get_query_plan(report)])
    mixed_pdf = report.toArrow().to_pandas().set_index("doc_id").sort_index()
    docs = read_table(spark, standard_tables, "documents").collect()
    assert mixed_pdf["size"].to_dict() == {
        doc.doc_id: len(re.findall(r"[^ \t-\r]+", doc.text)) for doc in docs
    }
    by_source = mixed_pdf.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    assert by_source.source_size.first().to_dict() == sizes
    assert by_source.target.first().to_dict() == pytest.approx(
        reference_allocation(sizes, weights, sum(sizes.values()))
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_sorted(queries.source_mix(spark, standard_tables)) == collect_sorted(
        report
    )
