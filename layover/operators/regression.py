"""Linear regression on samples with numeric ``features`` and a numeric ``label``.

The coefficient vector theta starts with the intercept. A gradient step on squared error is an affine
transform that does not itself depend on theta. Spark computes that transform once, so each iteration
is a small matrix product instead of another scan of the samples.

In this module, a *step* is such a transform, stored as a square matrix that acts on ``[*theta, 1]``.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.numeric import dot
from layover.operators.ordering import sort_by_range
from layover.workspace import materialize

# Relative tolerance below which features are treated as constant or collinear.
RANK_TOLERANCE = 1e-12


class DivergenceError(ArithmeticError):
    """Raised when a coefficient becomes non-finite because alpha is too large for the feature scale."""


@dataclass(frozen=True)
class Moments:
    """Sample count, means and covariances of the features and the label, with the label last."""

    count: int
    means: np.ndarray
    covariances: np.ndarray


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares solution. ``theta`` is empty if the solution is not unique."""

    theta: list[float]
    count: int
    rmse: float | None


def symmetric_from_triangle(triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    matrix = np.zeros((size, size))
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix.T[upper_indices] = triangle
    return matrix


def compute_moments(samples: DataFrame, feature_count: int) -> Moments:
    """Compute the sufficient statistics for least squares in a single aggregation."""
    columns = [
        *(F.col("features")[index] for index in range(feature_count)),
        F.col("label"),
    ]
    flattened = samples.select(
        *[column.alias(f"x{n}") for n, column in enumerate(columns)]
    )
    names = flattened.columns
    pairs = itertools.combinations_with_replacement(names, 2)
    count, means, triangle = flattened.agg(
        F.count("*"),
        F.array(*map(F.avg, names)),
        F.array(*itertools.starmap(F.covar_pop, pairs)),
    ).first()
    if count == 0:
        return Moments(0, np.zeros(len(names)), np.zeros((len(names), len(names))))
    return Moments(
        count, np.array(means), symmetric_from_triangle(triangle, len(names))
    )


def fit_least_squares(samples: DataFrame, feature_count: int) -> LeastSquaresFit:
    """Fit ordinary least squares by solving the normal equations on standardized features."""
    moments = compute_moments(samples, feature_count)
    means = moments.means[:-1]
    label_mean = moments.means[-1]
    label_covariances = moments.covariances[:-1, -1]
    label_variance = moments.covariances[-1, -1]
    stddevs = np.sqrt(moments.covariances.diagonal()[:-1])
    if (stddevs <= RANK_TOLERANCE * np.abs(means)).any():
        return LeastSquaresFit([], moments.count, None)
    correlations = moments.covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() <= RANK_TOLERANCE:
        return LeastSquaresFit([], moments.count, None)
    slopes = np.linalg.solve(correlations, label_covariances / stddevs) / stddevs
    rmse = math.sqrt(max(label_variance - slopes @ label_covariances, 0))
    return LeastSquaresFit(
        [float(label_mean - slopes @ means), *slopes.tolist()], moments.count, rmse
    )


def prediction(features: Column, theta: Sequence[float]) -> Column:
    """Return the linear model's prediction, or null if ``theta`` is empty."""
    if not theta:
        return F.lit(None).cast("double")
    intercept, *slopes = theta
    return intercept + dot(features, F.lit(slopes), len(slopes))


def apply_step(step: np.ndarray, theta: Sequence[float]) -> list[float]:
    """Apply one iteration and return the updated coefficients."""
    with np.errstate(over="ignore", invalid="ignore"):
        updated_theta = step[:-1] @ np.append(theta, 1.0)
    if not np.isfinite(updated_theta).all():
        raise DivergenceError(
            "the coefficients diverged; lower alpha or scale the features"
        )
    return updated_theta.tolist()


def batch_gradient_step(
    samples: DataFrame, feature_count: int, alpha: float
) -> np.ndarray:
    """Build the step matrix for full-batch gradient descent: ``theta += alpha * mean(error * x)``."""
    moments = compute_moments(samples, feature_count)
    step = np.identity(feature_count + 2)
    if moments.count:
        means = np.append(1.0, moments.means)
        second_moments = np.outer(means, means) + np.pad(moments.covariances, (1, 0))
        step[:-1, :-1] -= alpha * second_moments[:-1, :-1]
        step[:-1, -1] = alpha * second_moments[:-1, -1]
    return step


def _compose_steps(steps: Iterable[np.ndarray]) -> np.ndarray:
    return functools.reduce(lambda acc, step: step @ acc, steps)


def _compute_sgd_pass(rows: np.ndarray) -> np.ndarray:
    """Build the step matrix for a sequential SGD pass over ``[learning_rate, *features, label]`` rows.

    Rows are split into contiguous chunks, and updates are vectorized across chunks to shorten the loop.
    """
    learning_rates = rows[:, :1]
    features = rows[:, 1:-1]
    labels = rows[:, -1:]
    ones = np.ones_like(learning_rates)
    directions = learning_rates * np.hstack([ones, features, 0 * ones])
    errors = np.hstack([-ones, -features, labels])
    chunk_size = math.isqrt(len(rows) - 1) + 1
    size = rows.shape[1]
    padding = ((0, chunk_size * chunk_size - len(rows)), (0, 0))
    directions = np.pad(directions, padding).reshape(chunk_size, chunk_size, size, 1)
    errors = np.pad(errors, padding).reshape(chunk_size, chunk_size, 1, size)
    steps = np.tile(np.identity(size), (chunk_size, 1, 1))
    for offset in range(chunk_size):
        steps += directions[:, offset] @ (errors[:, offset] @ steps)
    return _compose_steps(steps)


def _compute_segment_steps(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one step matrix for each file's segment of a sorted partition."""

    def iter_batch_steps() -> Iterator[tuple[str, int, np.ndarray]]:
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
            file_runs = pc.run_end_encode(batch["file_name"])
            bounds = itertools.pairwise([0, *file_runs.run_ends.to_pylist()])
            for file_name, (start, end) in zip(file_runs.values.to_pylist(), bounds):
                yield file_name, batch["line_id"][start].as_py(), _compute_sgd_pass(
                    rows[start:end]
                )

    with np.errstate(over="ignore", invalid="ignore"):
        for file_name, group in itertools.groupby(
            iter_batch_steps(), lambda entry: entry[0]
        ):
            _, line_ids, steps = zip(*group)
            step = _compose_steps(steps).ravel()
            yield pa.record_batch(
                {"file_name": [file_name], "line_id": line_ids[:1], "step": [step]}
            )


def averaged_sgd_step(
    samples: DataFrame, feature_count: int, alpha: float
) -> np.ndarray:
    """Build the step matrix that runs one SGD pass per file and averages the results.

    A file of n samples is processed in ``line_id`` order with learning rate alpha / n. Steps compose
    by matrix multiplication, so a large file is split into segments that run in parallel.
    """
    size = feature_count + 2

    @F.pandas_udf("array<double>")
    def compose_segments(segment_steps: pd.Series) -> pd.Series:
        return segment_steps.map(
            lambda elements: _compose_steps(elements.reshape(-1, size, size)).ravel()
        )

    learning_rates = materialize(
        samples.groupBy("file_name").agg((alpha / F.count("*")).alias("rate"))
    )
    row = F.concat(F.array("rate"), "features", F.array("label")).alias("row")
    training_rows = samples.join(learning_rates, "file_name").select(
        "file_name", "line_id", row
    )
    segment_steps = sort_by_range(training_rows, ["file_name", "line_id"]).mapInArrow(
        _compute_segment_steps, "file_name string, line_id long, step array<double>"
    )
    ordered_steps = F.flatten(
        F.sort_array(F.collect_list(F.struct("line_id", "step")))["step"]
    )
    steps_by_file = segment_steps.groupBy("file_name").agg(
        ordered_steps.alias("stretches")
    )
    elements = steps_by_file.select(
        F.posexplode(compose_segments("stretches")).alias("cell", "value")
    )
    # The UDF returns overflowed values as null. Convert them to NaN so that avg does not skip them.
    means = (
        elements.groupBy("cell")
        .agg(F.avg(F.coalesce("value", F.lit(math.nan))))
        .collect()
    )
    if not means:
        return np.identity(size)
    return np.reshape([mean for _, mean in sorted(means)], (size, size))
