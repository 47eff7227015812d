"""k-nearest neighbors and naive Bayes queries over the training samples and flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.jobs import loads
from layover.jobs import models as jobs
from layover.operators import bayes, columns, delay_models, neighbors
from layover.plans.sql import decimals_sql
from layover.plans.tables import load_flights, table_path
from layover.sources.samples import (
    MEASURES,
    TRAITS,
    read_unlabelled_samples,
    read_samples,
)
from layover.workspace import scratch_path, materialize


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "probe_lines"), table_path(data_dir, "sample_lines")


def _read_measure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_samples(spark, table_path(data_dir, "sample_lines"), MEASURES)


def feature_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features and label of each valid training line into a table and read it back."""
    output_path = scratch_path(spark, "samples")
    return loads.feature_load(spark, table_path(data_dir, "sample_lines"), output_path)


MEASURE_SAMPLES_SQL = f"""(
SELECT line_id, string_split(line, ' ')[1:4]::DOUBLE[] AS x,
    replace(string_split(line, ' ')[5], '"', '') AS label
FROM sample_lines
WHERE data_set = 'measures' AND regexp_full_match(line, '{decimals_sql(4, " ")} "*[^ "][^ ]*'))"""

TRAIT_SAMPLES_SQL = """(
SELECT line_id, file_name, string_split(line, ',')[1:6] AS x, string_split(line, ',')[7] AS label
FROM sample_lines WHERE data_set = 'traits' AND regexp_full_match(line, '([^,]*,){6}[^,]+'))"""

YIELD_SAMPLES_SQL = f"""(
SELECT line_id, file_name, string_split(line, ',')[1:4]::DOUBLE[] AS x,
    string_split(line, ',')[5] AS label
FROM sample_lines WHERE data_set = 'yields' AND regexp_full_match(line, '{decimals_sql(5, ",")}'))"""

FEATURE_LOAD_SQL = f"""
SELECT line_id, 'measures' AS data_set, x AS numeric_features, NULL::VARCHAR[] AS text_features, label
FROM {MEASURE_SAMPLES_SQL}
UNION ALL SELECT line_id, 'traits', NULL, x, label FROM {TRAIT_SAMPLES_SQL}
UNION ALL SELECT line_id, 'yields', x, NULL, label FROM {YIELD_SAMPLES_SQL}"""


def _three_nearest_sql(query_points_sql: str, join_condition: str) -> str:
    """Build SQL for a brute-force 3-NN search and majority vote for each query point."""
    squared_distance = " + ".join(
        f"(s.x[{i}] - p.x[{i}]) * (s.x[{i}] - p.x[{i}])" for i in range(1, 5)
    )
    return f"""(
SELECT *, CASE WHEN near[2].label = near[3].label THEN near[2].label
               WHEN near[1].label IN (near[2].label, near[3].label) THEN near[1].label
               ELSE list_min([n.label FOR n IN near]) END AS vote
FROM (SELECT p.line_id, min_by({{'id': s.line_id, 'label': s.label, 'squared': {squared_distance}}},
                               (round({squared_distance}, 8), s.line_id), 3) AS near
      FROM {query_points_sql} p JOIN {MEASURE_SAMPLES_SQL} s ON {join_condition} GROUP BY 1))"""


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled sample by majority vote of its three nearest neighbors."""
    return jobs.knn_classify(
        spark, *_input_paths(data_dir), scratch_path(spark, "labels")
    )


_MEASURE_QUERIES_SQL = f"""(
SELECT line_id, string_split(line, ' ')::DOUBLE[] AS x FROM probe_lines
WHERE data_set = 'measures' AND regexp_full_match(line, '{decimals_sql(4, " ")}'))"""

KNN_CLASSIFY_SQL = f"""
SELECT line_id, vote AS label, [n.id FOR n IN near] AS neighbor_ids,
    sqrt(near[1].squared) AS nearest_distance
FROM {_three_nearest_sql(_MEASURE_QUERIES_SQL, "true")}"""


def knn_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix from leave-one-out cross-validation of a 3-NN classifier."""
    return neighbors.leave_one_out(
        _read_measure_samples(spark, data_dir), MEASURES.feature_count, count=3
    )


KNN_LEAVE_ONE_OUT_SQL = f"""
SELECT label AS actual_label, vote AS predicted_label, count(*) AS sample_count
FROM {_three_nearest_sql(MEASURE_SAMPLES_SQL, "p.line_id <> s.line_id")}
JOIN {MEASURE_SAMPLES_SQL} USING (line_id) GROUP BY 1, 2"""


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbors for each sample, with high recall."""
    samples = _read_measure_samples(spark, data_dir)
    return neighbors.approx_neighbor_graph(samples, MEASURES.feature_count, count=3)


def class_center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's distance to its class centroid, for outlier detection."""
    samples = _read_measure_samples(spark, data_dir)
    feature_means = [F.avg(F.col("features")[i]) for i in range(MEASURES.feature_count)]
    centroids = samples.groupBy("label").agg(F.array(*feature_means).alias("center"))
    metrics = columns.with_vector_metrics(
        samples.join(materialize(centroids), "label"), "features", "center"
    )
    return metrics.select("line_id", "label", "distance", "dot_product")


CLASS_CENTER_DISTANCES_SQL = f"""
SELECT line_id, label, list_distance(x, center) AS distance,
    list_dot_product(x, center) AS dot_product
FROM {MEASURE_SAMPLES_SQL}
JOIN (SELECT label, [avg(x[1]), avg(x[2]), avg(x[3]), avg(x[4])] AS center
      FROM {MEASURE_SAMPLES_SQL} GROUP BY 1) USING (label)"""


def _models_sql(model_key_sql: str) -> str:
    """Build CTEs that train and apply one naive Bayes model per value of `model_key_sql`."""
    return f"""
WITH samples AS (SELECT {model_key_sql} AS model, label, x FROM {TRAIT_SAMPLES_SQL}),
classes AS (
    SELECT model, label, count(*) AS class_count,
        count(*) / sum(count(*)) OVER (PARTITION BY model) AS prior
    FROM samples GROUP BY 1, 2),
counts AS (
    SELECT model, label, n::INT AS feature_index, x[n + 1] AS feature_value, count(*) AS seen
    FROM samples, range(6) AS positions(n) GROUP BY ALL),
models AS (
    SELECT model, label, feature_index, feature_value, coalesce(seen, 0) AS value_count,
        class_count, prior, value_count / class_count AS likelihood
    FROM classes JOIN (SELECT DISTINCT model, feature_index, feature_value FROM counts) USING (model)
    LEFT JOIN counts USING (model, label, feature_index, feature_value)),
scores AS (
    SELECT line_id, c.model, c.label, c.prior * coalesce(product(likelihood), 1) AS score
    FROM (SELECT line_id, n, string_split(line, ',')[n + 1] AS probed
          FROM probe_lines, range(6) AS positions(n)
          WHERE data_set = 'traits' AND len(string_split(line, ',')) = 6)
    JOIN classes c ON true
    LEFT JOIN models m
        ON m.model = c.model AND m.label = c.label AND feature_index = n AND feature_value = probed
    GROUP BY line_id, c.model, c.label, c.prior),
winners AS (
    SELECT line_id, model, min(label) AS label, arg_min(score, label) AS score
    FROM (FROM scores QUALIFY score >= (1 - 1e-9) * max(score) OVER (PARTITION BY line_id, model))
    GROUP BY 1, 2)"""


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a categorical naive Bayes model, then read back its counts and probabilities."""
    model_path = scratch_path(spark, "model")
    return jobs.naive_bayes_model(
        spark, table_path(data_dir, "sample_lines"), model_path
    )


NAIVE_BAYES_MODEL_SQL = f"{_models_sql('0')} SELECT * EXCLUDE (model) FROM models"


def naive_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely label and its score for each unlabelled categorical sample."""
    return jobs.naive_bayes_classify(
        spark, *_input_paths(data_dir), scratch_path(spark, "labels")
    )


NAIVE_BAYES_CLASSIFY_SQL = (
    f"{_models_sql('0')} SELECT line_id, label, score FROM winners"
)


def naive_bayes_file_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled sample by majority vote, using one model per training file."""
    query_path, training_path = _input_paths(data_dir)
    return bayes.classify_by_file_vote(
        read_samples(spark, training_path, TRAITS),
        read_unlabelled_samples(spark, query_path, TRAITS),
    )


NAIVE_BAYES_FILE_VOTE_SQL = f"""{_models_sql("file_name")}
SELECT line_id, label, count(*) AS votes, sum(count(*)) OVER (PARTITION BY line_id)::BIGINT AS voters
FROM winners GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY count(*) DESC, label) = 1"""


def naive_bayes_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix from leave-one-out cross-validation of categorical naive Bayes."""
    return bayes.leave_one_out(
        read_samples(spark, table_path(data_dir, "sample_lines"), TRAITS)
    )


def flight_delay_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual late-arrival flags for each flight in the latest year."""
    return delay_models.predict_latest_year(load_flights(spark, data_dir))


FLIGHT_DELAY_BAYES_SQL = """
WITH traits AS (
    SELECT record_id, flight_year = (SELECT max(flight_year) FROM flights) AS is_latest,
        coalesce(arr_delay > 0, false) AS late, n,
        [carrier, origin, dest, flight_month::VARCHAR, day_of_week::VARCHAR,
         (sched_dep_time // 100)::VARCHAR][n + 1] AS value
    FROM flights, range(6) AS positions(n)),
classes AS (
    SELECT count(*) FILTER (late) AS all_late, count(*) FILTER (NOT late) AS all_punctual
    FROM traits WHERE NOT is_latest AND n = 0),
shares AS (
    SELECT n, value, count(*) FILTER (late) / greatest(any_value(all_late), 1) AS if_late,
        count(*) FILTER (NOT late) / greatest(any_value(all_punctual), 1) AS if_punctual
    FROM traits, classes WHERE NOT is_latest GROUP BY 1, 2)
SELECT record_id,
    (1 - 1e-9) * all_late * coalesce(product(if_late), 1)
        > all_punctual * coalesce(product(if_punctual), 1) AS predicted_delayed,
    late AS actual_delayed
FROM classes, traits t LEFT JOIN shares s ON t.n = s.n AND t.value IS NOT DISTINCT FROM s.value
WHERE is_latest GROUP BY record_id, late, all_late, all_punctual"""
