"""Unsmoothed naive Bayes over categorical ``features`` (a string array; null is its own category).

A class's score is its prior times the likelihood of each of the query's feature values. A value
never seen for that feature in training is ignored; a value seen only in other classes makes the
score 0. Scores are computed in log space to avoid underflow with many features. Ties are broken
by the smallest label.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.workspace import shuffle_partitions, materialize

# Scores within this relative tolerance of the best score count as ties.
LOG_TIE_TOLERANCE = math.log1p(-1e-9)
# Maximum number of classes scored in a per-row array. Larger models are scored with a join.
MAX_LOOKUP_CLASSES = 256


def _feature_join_key(index: Column | int, value: Column) -> Column:
    """Build a null-safe join key from a feature's index and value."""
    return F.struct(
        F.lit(index).alias("feature_index"), value.alias("feature_value")
    ).alias("value")


def _explode_features(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    exploded = F.posexplode("features").alias("position", "text")
    return df.select(*keep, exploded).select(
        *keep, _feature_join_key(F.col("position"), F.col("text"))
    )


def _count_feature_values(
    samples: DataFrame, model_key: Sequence[str] = ()
) -> DataFrame:
    return materialize(
        _explode_features(samples, [*model_key, "label"])
        .groupBy(*model_key, "label", "value")
        .count()
    )


def _count_classes(counts: DataFrame, model_key: Sequence[str] = ()) -> DataFrame:
    first_feature_counts = counts.filter(F.col("value.feature_index") == 0)
    return materialize(
        first_feature_counts.groupBy(*model_key, "label").agg(
            F.sum("count").alias("class_count")
        )
    )


def train(samples: DataFrame) -> DataFrame:
    """Train in one pass, returning counts and probabilities per class and observed feature value."""
    counts = _count_feature_values(samples)
    observed = counts.select("*", "value.feature_index")
    sample_count = (
        observed.filter(F.col("feature_index") == 0).agg(F.sum("count")).scalar()
    )
    classes = observed.groupBy("feature_index", "label").agg(
        F.sum("count").alias("class_count")
    )
    # Salt the join: replicate the classes per salt to spread each feature's values across tasks.
    num_salts = shuffle_partitions(samples.sparkSession)
    classes = classes.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    value_count = F.coalesce("count", F.lit(0))
    return (
        observed.select(
            "feature_index", "value", F.pmod(F.hash("value"), num_salts).alias("lane")
        )
        .distinct()
        .join(classes, ["feature_index", "lane"])
        .join(counts, ["label", "value"], "left")
        .select(
            "label",
            "value.*",
            value_count.alias("value_count"),
            "class_count",
            (F.col("class_count") / sample_count).alias("prior"),
            (value_count / F.col("class_count")).alias("likelihood"),
        )
    )


def _join_feature_counts(
    counts: DataFrame, queries: DataFrame, query_key: Sequence[str]
) -> DataFrame:
    """Join each query's feature values to the ``count`` and ``class_count`` of matching classes."""
    return materialize(counts).join(_explode_features(queries, query_key), "value")


def _select_best_classes(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the best matched class (``winner``) for each query-model pair with a shared feature
    value. ``keys`` identifies the pair, and ``log`` is log(score * training sample count).
    """
    evidence = matched.groupBy(*keys, "label").agg(
        F.sum(F.log("count")).alias("log_counts"),
        F.log(F.max("class_count")).alias("log_size"),
        F.collect_list("value.feature_index").alias("matches"),
    )
    # A class has a nonzero score only if it matches every query value that its model has seen.
    window = Window.partitionBy(*keys)
    seen_count = F.size(
        F.array_distinct(F.flatten(F.collect_set("matches").over(window)))
    )
    log_score = F.col("log_counts") + (1 - F.size("matches")) * F.col("log_size")
    return (
        evidence.withColumn(
            "log",
            F.when(F.size("matches") == seen_count, log_score).otherwise(-math.inf),
        )
        .withColumn("best", F.max("log").over(window))
        .filter(F.col("log") >= F.col("best") + LOG_TIE_TOLERANCE)
        .groupBy(*keys)
        .agg(F.min("label").alias("winner"), F.min_by("log", "label").alias("log"))
    )


def _resolve_label(min_label: Column, majority_label: Column) -> Column:
    """Return the predicted label. An unmatched class can only be chosen as a fallback:
    ``majority_label`` if no class matches, or ``min_label`` if all classes score 0."""
    log_score = F.col("log")
    return (
        F.when(log_score.isNull(), majority_label)
        .when(log_score == -math.inf, min_label)
        .otherwise(F.col("winner"))
    )


def _majority_label() -> Column:
    return F.min_by("label", F.struct(-F.col("class_count"), "label"))


def _classify_by_join(queries: DataFrame, model: DataFrame) -> DataFrame:
    classes = model.select("label", "class_count").distinct()
    class_stats = classes.agg(
        F.min("label"), _majority_label(), F.max("class_count"), F.sum("class_count")
    )
    min_label, majority_label, majority_count, sample_count = map(
        F.lit, class_stats.first()
    )
    join_key = _feature_join_key(F.col("feature_index"), F.col("feature_value"))
    counts = model.select(
        "label", join_key, F.col("value_count").alias("count"), "class_count"
    ).filter("count > 0")
    best_classes = _select_best_classes(
        _join_feature_counts(
            counts, queries.select("features").distinct(), ["features"]
        ),
        ["features"],
    )
    score = F.coalesce(F.exp("log"), majority_count) / sample_count
    return queries.join(best_classes, "features", "left").select(
        *queries.columns,
        _resolve_label(min_label, majority_label).alias("label"),
        score.alias("score"),
    )


def _classify_by_lookup(
    queries: DataFrame,
    model: DataFrame,
    priors: Mapping[object, float],
    feature_count: int,
) -> DataFrame:
    log_likelihood = F.coalesce(F.log("likelihood"), F.lit(-math.inf)).alias("log")
    logs_by_class = F.sort_array(F.collect_list(F.struct("label", log_likelihood)))[
        "log"
    ].alias("logs")
    lookup = materialize(
        model.groupBy(
            _feature_join_key(F.col("feature_index"), F.col("feature_value"))
        ).agg(logs_by_class)
    )

    scored = queries
    log_scores = F.lit([math.log(prior) for prior in priors.values()]).cast(
        "array<double>"
    )
    for index in range(feature_count):
        key_col = f"_value_{index}"
        logs_col = f"_logs_{index}"
        join_key = _feature_join_key(index, F.col("features")[index])
        scored = scored.join(
            lookup.toDF(key_col, logs_col), join_key == F.col(key_col), "left"
        )
        feature_logs = F.coalesce(logs_col, F.array())
        log_scores = F.zip_with(
            log_scores, feature_logs, lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
        )

    is_best = F.transform(
        "_logs", lambda log_score: log_score >= F.array_max("_logs") + LOG_TIE_TOLERANCE
    )
    best_index = (F.array_position(is_best, True) - 1).cast("int")
    labels = F.lit(list(priors)).cast(f"array<{dict(model.dtypes)['label']}>")
    return scored.withColumn("_logs", log_scores).select(
        *queries.columns,
        F.get(labels, best_index).alias("label"),
        F.exp(F.get("_logs", best_index)).alias("score"),
    )


def classify(
    queries: DataFrame,
    model: DataFrame,
    feature_count: int,
    max_lookup_classes: int = MAX_LOOKUP_CLASSES,
) -> DataFrame:
    """Add the predicted ``label`` and its unnormalized ``score``; both are null for an empty model.

    With few classes, each feature needs one likelihood lookup. The lookup table is materialized
    first so that Spark can broadcast it when it is small, which avoids shuffling the queries.
    """
    priors = model.select("label", "prior").distinct().take(max_lookup_classes + 1)
    if len(priors) > max_lookup_classes:
        return _classify_by_join(queries, model)
    return _classify_by_lookup(queries, model, dict(sorted(priors)), feature_count)


def classify_by_file_vote(samples: DataFrame, queries: DataFrame) -> DataFrame:
    """Train one model per ``file_name`` and label each query's ``line_id`` by plurality vote.

    All models are trained in one aggregation and applied with one join on feature values, so no
    task has to process a whole file.
    """
    counts = _count_feature_values(samples, ["file_name"])
    classes = _count_classes(counts, ["file_name"])
    fallbacks = classes.groupBy("file_name").agg(
        F.min("label").alias("first"), _majority_label().alias("largest")
    )
    matched = _join_feature_counts(
        counts.join(classes, ["file_name", "label"]), queries, ["line_id"]
    )
    # Each model votes for its majority class by default; a feature match moves the vote to its prediction.
    default_votes = (
        fallbacks.groupBy("largest")
        .count()
        .agg(F.collect_list(F.struct("largest", "count")))
        .scalar()
    )
    vote_deltas = F.stack(
        F.lit(2),
        _resolve_label(F.col("first"), F.col("largest")),
        F.lit(1),
        "largest",
        F.lit(-1),
    )
    adjustments = (
        _select_best_classes(matched, ["line_id", "file_name"])
        .join(fallbacks, "file_name")
        .select("line_id", vote_deltas)
    )
    votes = (
        queries.select("line_id", default_votes.alias("blind"))
        .select("line_id", F.inline("blind"))
        .union(adjustments)
    )
    vote_counts = votes.groupBy("line_id", F.col("largest").alias("label")).agg(
        F.sum("count").alias("count")
    )
    return vote_counts.groupBy("line_id").agg(
        F.min_by("label", F.struct(-F.col("count"), "label")).alias("label"),
        F.max("count").alias("votes"),
        F.sum("count").alias("voters"),
    )


def leave_one_out(samples: DataFrame) -> DataFrame:
    """Compute the confusion matrix for leave-one-out cross-validation.

    The held-out sample's counts are subtracted from the full model, so no retraining is needed.
    Duplicate samples are predicted only once.
    """
    sample_key = ["features", "actual_label", "copies"]
    unique_samples = materialize(
        samples.groupBy("features", "label").agg(F.count("*").alias("copies"))
    )
    feature_values = _explode_features(unique_samples, ["label", "copies"])
    counts = materialize(
        feature_values.groupBy("label", "value").agg(F.sum("copies").alias("count"))
    )
    classes = _count_classes(counts)
    unique_samples = unique_samples.toDF(*sample_key)
    held_out_count = (F.col("label") == F.col("actual_label")).cast("long")
    matched = _join_feature_counts(
        counts.join(classes, "label"), unique_samples, sample_key
    )
    adjusted = matched.withColumns(
        {name: F.col(name) - held_out_count for name in ("count", "class_count")}
    )

    def top_two_classes(*order: Column | str) -> Column:
        """Return the top two classes minus the held-out sample, which can displace only the first."""
        entries = []
        for label, class_count in classes.orderBy(*order).take(2) or [(None, 0)]:
            remaining = class_count - (F.col("actual_label") == label).cast("long")
            label = F.lit(label).cast(classes.schema["label"].dataType)
            entries.append(
                F.when(
                    remaining > 0,
                    F.struct((-remaining).alias("rank"), label.alias("label")),
                )
            )
        return F.array(*entries)

    min_label = F.array_min(top_two_classes("label").label)
    majority_label = F.array_min(top_two_classes(F.desc("class_count"), "label")).label
    return (
        unique_samples.join(
            _select_best_classes(adjusted.filter(F.col("count") > 0), sample_key),
            sample_key,
            "left",
        )
        .withColumn("predicted_label", _resolve_label(min_label, majority_label))
        .groupBy("actual_label", "predicted_label")
        .agg(F.sum("copies").alias("sample_count"))
        .dropna(subset="predicted_label")
    )
