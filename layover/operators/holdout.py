"""Leave-one-file-out cross-validation for linear regression.

Least squares needs only the summed cross products of the intercept, features and label. Each fold's
training sums are the total minus those of the held-out file, so two scans cover any number of files.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.regression import (
    RANK_TOLERANCE,
    compute_moments,
    symmetric_from_triangle,
)
from layover.workspace import materialize

ERROR_METRICS = ("rmse", "mean_error")


def _cross_products_by_file(samples: DataFrame, feature_count: int) -> DataFrame:
    """Compute each file's ``row_count`` and ``products``, the upper triangle of its Gram matrix.

    Values are centered and features scaled first to limit precision loss when subtracting sums.
    """
    moments = compute_moments(samples, feature_count)
    *means, label_mean = moments.means.tolist()
    stddevs = np.sqrt(moments.covariances.diagonal()).tolist()
    features = [
        (F.col("features")[i] - mean) / (stddevs[i] or 1.0)
        for i, mean in enumerate(means)
    ]
    values = [F.lit(1.0), *features, F.col("label") - label_mean]
    scaled = samples.select(
        "file_name", *[value.alias(f"x{i}") for i, value in enumerate(values)]
    )
    column_pairs = itertools.combinations_with_replacement(
        map(F.col, scaled.columns[1:]), 2
    )
    products = F.array(*[F.sum(left * right) for left, right in column_pairs])
    return scaled.groupBy("file_name").agg(
        F.count("*").alias("row_count"), products.alias("products")
    )


def _compute_holdout_errors(
    holdout_gram: np.ndarray, total_gram: np.ndarray
) -> tuple[float, float]:
    """Return the ``ERROR_METRICS`` for a held-out file, or NaNs if the training data is rank deficient."""
    train_gram = total_gram - holdout_gram
    if (
        np.linalg.eigvalsh(train_gram[:-1, :-1]).min()
        <= RANK_TOLERANCE * total_gram[0, 0]
    ):
        return math.nan, math.nan
    weights = np.append(
        np.linalg.solve(train_gram[:-1, :-1], train_gram[:-1, -1]), -1.0
    )
    mean_products = holdout_gram / holdout_gram[0, 0]
    return (
        math.sqrt(max(weights @ mean_products @ weights, 0)),
        mean_products[0] @ weights,
    )


def cross_validate_by_file(samples: DataFrame, feature_count: int) -> DataFrame:
    """Return ``row_count``, ``rmse`` and ``mean_error`` (prediction minus label) per ``file_name``,
    using a model fitted on all other files. Both metrics are null if the fit is not unique.
    """
    gram_size = feature_count + 2
    file_stats = materialize(_cross_products_by_file(samples, feature_count))
    product_cols = [
        F.col("products")[i] for i in range(gram_size * (gram_size + 1) // 2)
    ]
    total_gram = symmetric_from_triangle(
        file_stats.agg(*map(F.sum, product_cols)).fillna(0.0).first(), gram_size
    )

    @F.pandas_udf(", ".join(f"{name} double" for name in ERROR_METRICS))
    def compute_errors(products: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _compute_holdout_errors(
                    symmetric_from_triangle(triangle, gram_size), total_gram
                )
                for triangle in products
            ],
            columns=ERROR_METRICS,
        )

    return file_stats.withColumn("errors", compute_errors("products")).select(
        "file_name", "row_count", "errors.*"
    )
