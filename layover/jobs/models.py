"""Classification, regression and matrix jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.strings import joined
from layover.operators import bayes, matrices, neighbors, regression
from layover.sources.coefficients import CoefficientStore
from layover.sources.delimited import write_delimited
from layover.sources.matrices import LEFT, RIGHT, get_latest_vectors
from layover.sources.samples import (
    MEASURES,
    TRAITS,
    YIELDS,
    parse_unlabelled_samples,
    read_unlabelled_samples,
    read_samples,
)
from layover.sources.tables import files_digest
from layover.sources.text import read_numbered_lines, write_lines
from layover.sources.versions import StaleStateError
from layover.workspace import checkpoint_eagerly, materialize


def _write_predictions(
    predictions: DataFrame, prediction_col: str, output_path: str
) -> DataFrame:
    """Write each input line and its prediction, separated by a tab."""
    results = checkpoint_eagerly(predictions.drop("features"))
    write_lines(results, joined(["line", prediction_col], "\t"), output_path)
    return results.drop("line")


def knn_classify(
    spark: SparkSession,
    probes_path: str,
    training_path: str,
    output_path: str,
    neighbor_count: int = 3,
    feature_count: int = MEASURES.feature_count,
) -> DataFrame:
    """Classify each unlabelled sample by majority vote of its nearest training samples."""
    sample_format = replace(MEASURES, feature_count=feature_count)
    samples = read_samples(spark, training_path, sample_format)
    unlabelled = read_unlabelled_samples(spark, probes_path, sample_format)
    predictions = neighbors.knn_classify(
        samples, unlabelled, feature_count, neighbor_count
    )
    return _write_predictions(predictions, "label", output_path)


def _train_bayes(
    spark: SparkSession, training_path: str, feature_count: int
) -> DataFrame:
    sample_format = replace(TRAITS, feature_count=feature_count)
    return bayes.train(
        read_samples(spark, training_path, sample_format, numbered=False)
    )


def _classify_with_bayes(
    unlabelled: DataFrame, model: DataFrame, feature_count: int, output_path: str
) -> DataFrame:
    predictions = bayes.classify(unlabelled, model, feature_count).dropna(
        subset="label"
    )
    return _write_predictions(predictions, "label", output_path)


def naive_bayes_model(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    feature_count: int = TRAITS.feature_count,
) -> DataFrame:
    """Train a naive Bayes model on categorical samples and store it as a table."""
    return materialize(_train_bayes(spark, training_path, feature_count), model_path)


def naive_bayes_apply(
    spark: SparkSession,
    probes_path: str,
    model_path: str,
    output_path: str,
    feature_count: int = TRAITS.feature_count,
) -> DataFrame:
    """Classify categorical samples with a stored naive Bayes model."""
    unlabelled = read_unlabelled_samples(
        spark, probes_path, replace(TRAITS, feature_count=feature_count)
    )
    return _classify_with_bayes(
        unlabelled, spark.read.parquet(model_path), feature_count, output_path
    )


def naive_bayes_classify(
    spark: SparkSession,
    probes_path: str,
    training_path: str,
    output_path: str,
    feature_count: int = TRAITS.feature_count,
) -> DataFrame:
    """Train a naive Bayes model and use it to classify categorical samples."""
    unlabelled = read_unlabelled_samples(
        spark, probes_path, replace(TRAITS, feature_count=feature_count)
    )
    model = checkpoint_eagerly(_train_bayes(spark, training_path, feature_count))
    return _classify_with_bayes(unlabelled, model, feature_count, output_path)


def naive_bayes_ask(
    spark: SparkSession, probe: str, training_path: str, output_path: str
) -> DataFrame:
    """Train a naive Bayes model and classify one sample, given as comma-separated values."""
    feature_count = len(probe.split(TRAITS.separator))
    line_df = spark.createDataFrame([(1, probe)], "line_id long, line string")
    unlabelled = parse_unlabelled_samples(
        line_df, replace(TRAITS, feature_count=feature_count)
    )
    model = checkpoint_eagerly(_train_bayes(spark, training_path, feature_count))
    return _classify_with_bayes(unlabelled, model, feature_count, output_path)


def _read_yields(
    spark: SparkSession, path: str, feature_count: int, numbered: bool
) -> DataFrame:
    return read_samples(
        spark, path, replace(YIELDS, feature_count=feature_count), numbered
    )


def linreg_averaged_sgd(
    spark: SparkSession,
    feature_count: int,
    alpha: float,
    iterations: int,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Fit a linear model by running SGD on each training file and averaging the coefficients.

    The coefficients are checkpointed after every iteration, and a restart resumes from the latest
    checkpoint. Resuming fails if the input files or the parameters have changed.
    """
    store = CoefficientStore(spark, output_path)
    store.claim(
        files=files_digest(spark, input_path),
        feature_count=feature_count,
        alpha=float(alpha),
    )
    if store.last_step() is None:
        store.save([0.0] * (feature_count + 1), step=0)
    if store.last_step() > iterations:
        raise StaleStateError(f"{output_path} is already past iteration {iterations}")
    remaining = range(store.last_step() + 1, iterations + 1)
    if remaining:
        samples = _read_yields(spark, input_path, feature_count, numbered=True)
        step = regression.averaged_sgd_step(samples, feature_count, alpha)
        theta = store.load()
        for iteration in remaining:
            theta = regression.apply_step(step, theta)
            store.save(theta, iteration)
    return store.rows()


def linreg_batch_gd(
    spark: SparkSession,
    feature_count: int,
    alpha: float,
    iterations: int,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Fit a linear model by full-batch gradient descent, which does not depend on row order."""
    samples = _read_yields(spark, input_path, feature_count, numbered=False)
    step = regression.batch_gradient_step(samples, feature_count, alpha)
    theta = [0.0] * (feature_count + 1)
    for _ in range(iterations):
        theta = regression.apply_step(step, theta)
    store = CoefficientStore(spark, output_path)
    store.save(theta)
    return store.rows()


def linreg_fit(
    spark: SparkSession, feature_count: int, input_path: str, output_path: str
) -> DataFrame:
    """Fit a linear model exactly, by least squares, and store its coefficients."""
    samples = _read_yields(spark, input_path, feature_count, numbered=False)
    store = CoefficientStore(spark, output_path)
    store.save(regression.fit_least_squares(samples, feature_count).theta)
    return store.rows()


def linreg_predict(
    spark: SparkSession,
    feature_count: int,
    probes_path: str,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Predict the target of each unlabelled sample using stored coefficients."""
    theta = CoefficientStore(spark, model_path).load()
    if theta and len(theta) != feature_count + 1:
        raise ValueError(
            f"the model has {len(theta) - 1} features, not {feature_count}"
        )
    unlabelled = read_unlabelled_samples(
        spark, probes_path, replace(YIELDS, feature_count=feature_count)
    )
    predictions = unlabelled.withColumn(
        "prediction", regression.prediction(F.col("features"), theta)
    )
    return _write_predictions(predictions, "prediction", output_path)


def matrix_multiply(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    length: int,
    height: int | None = None,
    width: int | None = None,
) -> DataFrame:
    """Multiply A (height by length) by B (length by width) and write row,column,value lines.

    Height and width default to the maximum index in the input plus one.
    """
    vectors = materialize(
        get_latest_vectors(read_numbered_lines(spark, input_path), length)
    )
    extents = dict(vectors.groupBy("matrix_name").agg(F.max("index") + 1).collect())
    height = height or extents.get(LEFT, 0)
    width = width or extents.get(RIGHT, 0)
    if extents.get(LEFT, 0) > height or extents.get(RIGHT, 0) > width:
        raise ValueError(f"an index lies outside the {height} by {width} product")
    rows, columns = (
        vectors.filter(F.col("matrix_name") == name) for name in (LEFT, RIGHT)
    )
    cells = matrices.multiply(rows, columns, (height, length, width))
    write_delimited(cells, output_path)
    return cells
