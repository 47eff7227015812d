"""Jobs that evaluate models on held-out samples. Each job writes a Parquet table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from layover.operators import bayes, holdout, neighbors
from layover.sources.samples import MEASURES, TRAITS, YIELDS, read_samples
from layover.workspace import materialize


def knn_leave_one_out(
    spark: SparkSession,
    training_path: str,
    output_path: str,
    neighbor_count: int = 3,
    feature_count: int = MEASURES.feature_count,
) -> DataFrame:
    """Compute a k-nearest neighbors confusion matrix using leave-one-out cross-validation."""
    samples = read_samples(
        spark, training_path, replace(MEASURES, feature_count=feature_count)
    )
    return materialize(
        neighbors.leave_one_out(samples, feature_count, neighbor_count), output_path
    )


def naive_bayes_leave_one_out(
    spark: SparkSession,
    training_path: str,
    output_path: str,
    feature_count: int = TRAITS.feature_count,
) -> DataFrame:
    """Compute a naive Bayes confusion matrix using leave-one-out cross-validation."""
    dataset_spec = replace(TRAITS, feature_count=feature_count)
    samples = read_samples(spark, training_path, dataset_spec, numbered=False)
    return materialize(bayes.leave_one_out(samples), output_path)


def linreg_file_holdout(
    spark: SparkSession,
    training_path: str,
    output_path: str,
    feature_count: int = YIELDS.feature_count,
) -> DataFrame:
    """Report linear regression error per training file using leave-one-file-out cross-validation."""
    dataset_spec = replace(YIELDS, feature_count=feature_count)
    samples = read_samples(spark, training_path, dataset_spec, numbered=False)
    return materialize(
        holdout.cross_validate_by_file(samples, feature_count), output_path
    )
