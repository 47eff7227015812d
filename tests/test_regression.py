"""Compare the single-pass regression trainers with iterative reference implementations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from layover.jobs import models as jobs
from layover.operators import delay_models, regression
from layover.plans import regressions as plans
from layover.plans.classifiers import YIELD_SAMPLES_SQL
from layover.plans.sql import decimals_sql
from layover.sources.coefficients import CoefficientStore
from layover.sources.versions import StaleStateError, VersionStore
from tests.builders import flight, make_flights_df, read_output_lines, write_files
from tests.comparison import assert_rows, sql_rows
from tests.failures import InjectedFailure, stopping_before_commit


def load_training_arrays(data_dir):
    """Return one array per training file, with columns for the intercept, features and label."""
    sql = f"SELECT file_name, x, label FROM {YIELD_SAMPLES_SQL} ORDER BY file_name, line_id"
    grouped = itertools.groupby(sql_rows(sql, data_dir), lambda row: row[0])
    return [np.array([[1, *x, float(y)] for _, x, y in rows]) for _, rows in grouped]


def reference_sgd(training_arrays, alpha, iterations):
    theta = np.zeros(5)
    for _ in range(iterations):
        local_thetas = []
        for rows in training_arrays:
            local_theta = theta.copy()
            for *x, y in rows:
                local_theta += alpha / len(rows) * (y - local_theta @ x) * np.array(x)
            local_thetas.append(local_theta)
        theta = np.mean(local_thetas, axis=0)
    return theta.tolist()


@pytest.mark.parametrize("finely_cut", [False, True])
def test_averaged_sgd_matches_reference(spark, data_dir, configure, finely_cut):
    if finely_cut:
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    expected = reference_sgd(load_training_arrays(data_dir), alpha=0.5, iterations=10)
    assert_rows(plans.linreg_averaged_sgd(spark, data_dir), list(enumerate(expected)))


def test_batch_gd_matches_reference(spark, data_dir):
    rows = np.vstack(load_training_arrays(data_dir))
    theta = np.zeros(5)
    x, y = rows[:, :-1], rows[:, -1]
    for _ in range(20):
        theta = theta + 0.3 * (y - x @ theta) @ x / len(x)
    assert_rows(plans.linreg_batch_gd(spark, data_dir), list(enumerate(theta.tolist())))


def test_predictions_match_least_squares_model(spark, data_dir):
    rows = np.vstack(load_training_arrays(data_dir))
    theta = np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0]
    feature_rows = sql_rows(
        "SELECT line_id, string_split(line, ',')::DOUBLE[] FROM probe_lines "
        f"WHERE data_set = 'yields' AND regexp_full_match(line, '{decimals_sql(4, ',')}')",
        data_dir,
    )
    expected = [(line_id, float(theta @ [1, *x])) for line_id, x in feature_rows]
    assert_rows(plans.linreg_predict(spark, data_dir), expected)


def test_arrival_delay_model_matches_least_squares_solution(spark, data_dir):
    select_sql = "SELECT 1, dep_delay, distance, taxi_out, arr_delay FROM flights"
    rows = np.array(
        sql_rows(f"FROM ({select_sql}) WHERE COLUMNS(*) IS NOT NULL", data_dir), float
    )
    scales = np.abs(rows[:, :-1]).max(axis=0)
    theta, (squared_error,), *_ = np.linalg.lstsq(rows[:, :-1] / scales, rows[:, -1])
    expected = (
        *(theta / scales).tolist(),
        len(rows),
        float(np.sqrt(squared_error / len(rows))),
    )
    assert_rows(plans.arrival_delay_regression(spark, data_dir), [expected])


@pytest.mark.parametrize(
    "predictors",
    [
        [],
        [(1, 5, 2), (2, 3, 9), (7, 1, 1)],
        [(n, 333, n * n) for n in range(50)],
        [(n, n * n, 3 * n - n * n + 7) for n in range(50)],
    ],
    ids=["no rows", "too few rows", "constant", "dependent"],
)
def test_rank_deficient_input_returns_null_coefficients(spark, predictors):
    flights = [
        flight(arr_delay=a % 3, dep_delay=a, distance=b, taxi_out=c)
        for a, b, c in predictors
    ]
    model_df = delay_models.arrival_delay_regression(
        make_flights_df(spark, flights).repartition(7)
    )
    assert_rows(model_df, [(None, None, None, None, len(flights), None)])


def test_empty_input_returns_zero_coefficients(spark, empty_tables):
    for query in (plans.linreg_averaged_sgd, plans.linreg_batch_gd):
        assert_rows(query(spark, empty_tables), [(index, 0.0) for index in range(5)])


@pytest.fixture
def line(tmp_path):
    """Write samples of y = 2x + 1 to two files of different sizes and return their directory."""
    points = [f"{x},{2 * x + 1}" for x in (-2, -1, 0, 1, 2, 1.5, -1.5)]
    return write_files(tmp_path / "in", {"a.txt": points[:5], "b.txt": points[5:]})


def test_restart_resumes_from_last_saved_iteration(spark, line, tmp_path, out):
    baseline_df = jobs.linreg_averaged_sgd(
        spark, 1, 0.1, 6, line, str(tmp_path / "straight")
    )
    assert list(VersionStore(spark, str(tmp_path / "straight")).complete()) == [6]
    with stopping_before_commit(after=3), pytest.raises(InjectedFailure):
        jobs.linreg_averaged_sgd(spark, 1, 0.1, 6, line, out)
    assert CoefficientStore(spark, out).last_step() == 2
    with stopping_before_commit(after=4):
        assert_rows(
            jobs.linreg_averaged_sgd(spark, 1, 0.1, 6, line, out), baseline_df.collect()
        )


def test_restart_rejects_changed_data_or_parameters(spark, line, tmp_path, out):
    jobs.linreg_averaged_sgd(spark, 1, 0.1, 3, line, out)
    other_dir = write_files(tmp_path / "other", {"a.txt": ["1,5"]})
    for alpha, iterations, training_dir in [
        (0.2, 3, line),
        (0.1, 2, line),
        (0.1, 3, other_dir),
    ]:
        with pytest.raises(StaleStateError):
            jobs.linreg_averaged_sgd(spark, 1, alpha, iterations, training_dir, out)


@pytest.mark.parametrize("job", [jobs.linreg_averaged_sgd, jobs.linreg_batch_gd])
def test_training_raises_on_divergence(spark, line, out, job):
    with pytest.raises(regression.DivergenceError):
        job(spark, 1, 1e100, 5, line, out)


def test_batch_gd_converges_and_saved_model_predicts(spark, line, tmp_path, out):
    model_dir = str(tmp_path / "model")
    features_dir = write_files(tmp_path / "probes", {"p.txt": ["10"]})
    assert_rows(
        jobs.linreg_batch_gd(spark, 1, 0.3, 500, line, model_dir), [(0, 1.0), (1, 2.0)]
    )
    assert_rows(
        jobs.linreg_predict(spark, 1, features_dir, model_dir, out), [(1, 21.0)]
    )


def test_model_without_coefficients_predicts_na(spark, tmp_path, out):
    training_dir = write_files(tmp_path / "in", {"a.txt": ["0.1,1", "0.1,2", "0.1,4"]})
    model_dir = str(tmp_path / "model")
    features_dir = write_files(tmp_path / "probes", {"p.txt": ["10"]})
    assert jobs.linreg_fit(spark, 1, training_dir, model_dir).isEmpty()
    jobs.linreg_predict(spark, 1, features_dir, model_dir, out)
    assert read_output_lines(out) == ["10\tNA"]
