"""Linear regression models for the yield samples and for arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.jobs import models as jobs
from layover.operators import delay_models, holdout
from layover.plans.tables import load_flights, table_path
from layover.sources.samples import YIELDS, read_samples
from layover.workspace import scratch_path


def linreg_averaged_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients after ten iterations, each averaging one SGD pass per training file."""
    return jobs.linreg_averaged_sgd(
        spark,
        YIELDS.feature_count,
        alpha=0.5,
        iterations=10,
        input_path=table_path(data_dir, "sample_lines"),
        output_path=scratch_path(spark, "model"),
    )


def linreg_batch_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients after twenty iterations of full-batch gradient descent."""
    return jobs.linreg_batch_gd(
        spark,
        YIELDS.feature_count,
        alpha=0.3,
        iterations=20,
        input_path=table_path(data_dir, "sample_lines"),
        output_path=scratch_path(spark, "model"),
    )


def linreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a least-squares model, then return its prediction for each unlabelled row."""
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "predictions")
    jobs.linreg_fit(
        spark, YIELDS.feature_count, table_path(data_dir, "sample_lines"), model_path
    )
    unlabelled_path = table_path(data_dir, "probe_lines")
    return jobs.linreg_predict(
        spark, YIELDS.feature_count, unlabelled_path, model_path, output_path
    )


def linreg_file_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's error from leave-one-file-out cross-validation of a least-squares model."""
    samples = read_samples(spark, table_path(data_dir, "sample_lines"), YIELDS)
    return holdout.cross_validate_by_file(samples, YIELDS.feature_count)


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model of arrival delay on departure delay, distance and taxi-out time."""
    return delay_models.arrival_delay_regression(load_flights(spark, data_dir))
