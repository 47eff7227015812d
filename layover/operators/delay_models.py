"""Arrival delay models trained on flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.delays import is_arrival_delayed
from layover.functions.numeric import integer_divide
from layover.operators import bayes, regression
from layover.workspace import checkpoint_eagerly

CATEGORIES = ("carrier", "origin", "dest", "flight_month", "day_of_week")
PREDICTORS = ("dep_delay", "distance", "taxi_out")


def predict_latest_year(flights: DataFrame) -> DataFrame:
    """Predict which flights in the latest year arrive late, training naive Bayes on earlier years.

    The features are ``CATEGORIES`` and the scheduled departure hour.
    """
    feature_cols = [
        *map(F.col, CATEGORIES),
        integer_divide(F.col("sched_dep_time"), 100),
    ]
    featurized = flights.withColumn(
        "features", F.array(*[col.cast("string") for col in feature_cols])
    )
    year, (latest_year,) = (
        F.col("flight_year"),
        flights.agg(F.max("flight_year")).first(),
    )
    model = checkpoint_eagerly(
        bayes.train(
            featurized.filter(year < latest_year).withColumn(
                "label", is_arrival_delayed()
            )
        )
    )
    return bayes.classify(
        featurized.filter(year == latest_year), model, len(feature_cols)
    ).select(
        "record_id",
        F.coalesce("label", F.lit(False)).alias("predicted_delayed"),
        is_arrival_delayed().alias("actual_delayed"),
    )


def arrival_delay_regression(flights: DataFrame) -> DataFrame:
    """Fit arrival delay on ``PREDICTORS`` by least squares; return one row of coefficients and RMSE."""
    samples = flights.dropna(subset=["arr_delay", *PREDICTORS]).select(
        F.array(*PREDICTORS).alias("features"), F.col("arr_delay").alias("label")
    )
    fit = regression.fit_least_squares(samples, len(PREDICTORS))
    names = ["intercept", *[f"{name}_coef" for name in PREDICTORS]]
    coefficients = dict(zip(names, fit.theta))
    return flights.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(coefficients.get(name)).cast("double").alias(name) for name in names],
        F.lit(fit.count).cast("long").alias("row_count"),
        F.lit(fit.rmse).cast("double").alias("rmse"),
    )
