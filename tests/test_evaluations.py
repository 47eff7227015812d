"""Check holdout evaluations against retraining the model for each held-out sample or file."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from layover.jobs import evaluations as jobs
from layover.plans import classifiers, regressions
from tests.builders import write_files
from tests.comparison import assert_rows, sql_rows


def reference_prediction(samples, features):
    seen_indices = [
        i
        for i, value in enumerate(features)
        if any(sample[i] == value for sample in samples)
    ]

    def score(label):
        class_rows = [sample for sample in samples if sample[-1] == label]
        likelihoods = [
            Fraction(sum(row[i] == features[i] for row in class_rows), len(class_rows))
            for i in seen_indices
        ]
        return len(class_rows) * math.prod(likelihoods)

    return max(sorted({sample[-1] for sample in samples}), key=score)


def test_naive_bayes_leave_one_out_matches_retraining(spark, tmp_path, out):
    rng = random.Random(3)
    values = ["", "NA", "a", "a", "A", "é"]
    samples = [(*rng.choices(values, k=3), rng.choice("xxyz")) for _ in range(80)]
    samples += [("a", "a", "a", "y")] * 40 + [
        ("unique", "a", "", "z"),
        ("a", "A", "", "lone"),
    ]
    lines = [*map(",".join, samples), "too,short", ""]
    expected = Counter(
        (sample[-1], reference_prediction(samples[:i] + samples[i + 1 :], sample[:-1]))
        for i, sample in enumerate(samples)
    )
    result = jobs.naive_bayes_leave_one_out(
        spark, write_files(tmp_path / "in", {"a": lines}), out, 3
    )
    assert_rows(result, [(*labels, count) for labels, count in expected.items()])


def test_every_sample_is_predicted_once(spark, data_dir):
    confusion_matrix = classifiers.naive_bayes_leave_one_out(spark, data_dir)
    class_counts = sql_rows(
        f"SELECT label, count(*) FROM {classifiers.TRAIT_SAMPLES_SQL} GROUP BY 1",
        data_dir,
    )
    assert_rows(
        confusion_matrix.groupBy("actual_label").sum("sample_count"), class_counts
    )


def test_knn_leave_one_out_from_text_files(spark, tmp_path, out):
    training_path = write_files(tmp_path / "in", {"a": ["1 fern", "2 fern", "9 moss"]})
    result = jobs.knn_leave_one_out(
        spark, training_path, out, neighbor_count=1, feature_count=1
    )
    assert_rows(result, [("fern", "fern", 2), ("moss", "fern", 1)])


def test_linreg_file_holdout_matches_refitting(spark, data_dir):
    samples = sql_rows(
        f"SELECT file_name, x, label FROM {classifiers.YIELD_SAMPLES_SQL}", data_dir
    )
    file_names = np.array([name for name, _, _ in samples])
    rows = np.array([[1, *x, float(y)] for _, x, y in samples])
    result = regressions.linreg_file_holdout(spark, data_dir).collect()
    assert sorted(row.file_name for row in result) == sorted(set(file_names))
    for name, *metrics in result:
        holdout = rows[file_names == name]
        train = rows[file_names != name]
        errors = (
            holdout[:, :-1]
            @ np.linalg.lstsq(train[:, :-1], train[:, -1], rcond=None)[0]
            - holdout[:, -1]
        )
        assert metrics == pytest.approx(
            [len(holdout), np.sqrt(np.mean(errors**2)), errors.mean()]
        )


def test_holdout_errors_are_null_when_training_data_is_rank_deficient(
    spark, tmp_path, out
):
    files = {"spread": ["1,3", "2,5", "4,9"], "constant": ["7,16", "7,16"]}
    result = jobs.linreg_file_holdout(
        spark, write_files(tmp_path / "in", files), out, feature_count=1
    )
    assert_rows(result, [("spread", 3, None, None), ("constant", 2, 1.0, -1.0)])


@pytest.mark.parametrize(
    "query", [classifiers.naive_bayes_leave_one_out, regressions.linreg_file_holdout]
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
