from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from layover.llm import quality, queries
from layover.llm.language import (
    ByteNetwork,
    filter_by_language,
    train_language_model,
    with_language,
)
from layover.llm.learning import stratified_sample
from layover.llm.quality import train_quality_model, with_quality
from layover.llm.tables import read_table
from tests.llm.corpus import (
    prose,
    table,
    texts,
    collect_sorted,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: object, words: int) -> str:
    """Generate synthetic, deliberately low-quality text."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (prose(n, 30, language), language)
        for n in range(30)
        for language in ("ka", "ör")
    ]
    rows += [rows[0], (None, "unseen"), ("123", "digits"), ("no label", None)]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_TEXT_SCHEMA)), steps=60
    )


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(9000).select(
        F.greatest("id", F.lit(3000)).alias("id"), (F.col("id") > 8990).alias("stratum")
    )
    sample = collect_sorted(stratified_sample(df, F.xxhash64("id"), 50))
    assert len(set(sample)) == len(sample) == 50 + 9
    assert (
        collect_sorted(stratified_sample(df.repartition(5), F.xxhash64("id"), 50))
        == sample
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork("abc", filters=3)
    rng = np.random.default_rng(0)
    network.embedding, network.output = network.embedding.astype(
        float
    ), network.output.astype(float)
    network.banks, network.bias = [
        bank.astype(float) for bank in network.banks
    ], network.bias.astype(float)
    windows = rng.integers(0, 256, (6, 12))
    labels = np.array([0, 1, 2, 0, 1, 2])

    def compute_loss() -> float:
        return -np.log(network.window_probabilities(windows)[range(6), labels]).mean()

    for weights, gradient in zip(network.weights(), network.gradients(windows, labels)):
        step = 1e-7 * rng.standard_normal(weights.shape)
        initial_loss = compute_loss()
        weights += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_predicts_language_from_full_text_for_every_row(spark, language_model):
    rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = €15 😀", "und"),
        (4, prose("new", 8), "ka"),
        (4, prose("new", 8), "ka"),
        (None, prose("loud", 8, "ör").upper(), "ör"),
        (6, f"{prose('opening', 2000)} {prose('rest', 50_000, 'ör')}", "ör"),
        (7, "0 " * 5000 + prose("late", 20), "ka"),
    ]
    assert language_model.languages == ["ka", "ör"]
    predictions = with_language(
        with_conflicting_columns(texts(spark, [row[:2] for row in rows])),
        language_model,
    ).collect()
    assert collect_sorted(
        (row.doc_id, row.text, row.lang_pred) for row in predictions
    ) == collect_sorted(rows)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.8 < row.score <= 1
        for row in predictions
    )


def test_filter_drops_low_confidence_and_unselected_languages(spark, language_model):
    mixed_text = f"{prose(3, 300)} {prose(3, 220, 'ör')}"
    docs = with_conflicting_columns(
        texts(
            spark,
            [
                (1, prose(1, 40)),
                (2, prose(2, 40, "ör")),
                (3, mixed_text),
                (4, None),
                (5, "?"),
            ],
        )
    )
    filtered_df = filter_by_language(docs, language_model, min_score=0.8)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df.select("doc_id", "score")) == [
        (1, "extra"),
        (2, "extra"),
    ]
    assert collect_sorted(
        filter_by_language(docs, language_model, 0.8, ["ör"]).select("doc_id")
    ) == [(2,)]


def test_language_is_undetermined_without_training_labels(spark, language_model):
    model = train_language_model(table(spark, [], LABELLED_TEXT_SCHEMA))
    docs = texts(spark, [(1, "word"), (2, None)])
    assert (
        collect_sorted(with_language(docs, model).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert collect_sorted(filter_by_language(docs, model)) == [(1, "word")]
    assert with_language(texts(spark, []), language_model).collect() == []


def test_language_accuracy_on_held_out_documents(spark, standard_tables):
    docs = read_table(spark, standard_tables, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, standard_tables)
        .join(docs, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_features_are_words_bigrams_and_within_word_char_ngrams():
    def count_features(*samples: str) -> list[list[int]]:
        return [
            [
                np.count_nonzero(ids != quality.PADDING_BUCKET)
                for ids in np.split(buckets, offsets)[1:-1]
            ]
            for buckets, offsets in quality.features(samples)
        ]

    trigrams, fourgrams, words, word_bigrams = count_features(
        "a  böse\tcat", "", "cat", " "
    )
    assert (trigrams, fourgrams, words, word_bigrams) == (
        [8, 0, 3, 0],
        [5, 0, 2, 0],
        [3, 0, 1, 0],
        [2, 0, 0, 0],
    )
    assert count_features("") == [[0]] * 4


def test_scores_quality_from_full_text_for_every_row(spark):
    docs = texts(
        spark,
        [(n, (junk if n % 2 else prose)(n, 40)) for n in range(60)]
        + [(60, None), (None, "x")],
    )
    labels = [(n, 1 - n % 2) for n in range(60)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (60, 0),
        (99, 1),
        (None, 1),
    ]
    model = train_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA)),
        updates=600,
    )
    rows = [
        (1, prose("new", 30)),
        (2, prose("new", 30)),
        (3, junk("new", 30)),
        (4, f"{prose('opening', 2000)} {junk('rest', 60_000)}"),
        (5, None),
        (6, ""),
        (None, " \n"),
    ]
    scores = dict(
        with_quality(with_conflicting_columns(texts(spark, rows)), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] == scores[2] > 0.9
    assert max(scores[3], scores[4]) < 0.1
    assert 0 < scores[5] == scores[6] == scores[None] < 1


def test_quality_score_is_neutral_without_training_labels(spark):
    model = train_quality_model(texts(spark, []), table(spark, [], LABEL_SCHEMA))
    assert with_quality(texts(spark, [(1, "word")]), model).first().score == 0.5
    assert with_quality(texts(spark, []), model).collect() == []


def test_quality_accuracy_on_held_out_documents(spark, standard_tables):
    labels = read_table(spark, standard_tables, "labels")
    rows = (
        queries.quality_scores(spark, standard_tables).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean([row.quality == row.predicted for row in rows if row.held_out]) > 0.93
    )
