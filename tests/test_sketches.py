"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from layover.operators import counting, enrolments, punctuality
from layover.plans.enrolments import EXACT_COURSE_LEARNERS_SQL, approx_course_learners
from layover.plans.punctuality import SORTED_DELAYS_SQL, approx_delay_percentiles
from layover.plans.text import EXACT_WORD_COUNTS_SQL, approx_frequent_words
from tests.comparison import sql_rows


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_by_dest = dict(sql_rows(SORTED_DELAYS_SQL, data_dir))
    rows = approx_delay_percentiles(spark, data_dir).collect()
    assert {row.dest: row.flight_count for row in rows} == {
        k: len(v) for k, v in delays_by_dest.items()
    }
    for row in rows:
        for name, quantile in punctuality.PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.flight_count), 1)
            max_rank = math.ceil((quantile + 0.005) * row.flight_count)
            assert row[name] in delays_by_dest[row.dest][min_rank - 1 : max_rank]


def test_learner_counts_are_within_tolerance_and_line_counts_are_exact(spark, data_dir):
    exact_counts = {
        course: counts
        for course, *counts in sql_rows(EXACT_COURSE_LEARNERS_SQL, data_dir)
    }
    rows = approx_course_learners(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for course, line_count, learner_count in rows:
        assert [
            line_count,
            pytest.approx(learner_count, rel=0.05, abs=2),
        ] == exact_counts[course]


def test_learner_counts_are_within_tolerance_at_high_cardinality(spark):
    enrolments_df = spark.range(600_000).selectExpr(
        "string(id % 250001) AS uid", "string(id % 2) AS course_id"
    )
    for row in enrolments.approx_course_learners(enrolments_df).collect():
        assert row.learners == pytest.approx(250_001, rel=0.03)


def assert_frequent_words(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {word for word, count in exact_counts.items() if count >= 0.002 * total} <= {
        r.word for r in rows
    }
    for word, estimate, total_words in rows:
        assert total_words == total and exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.001 * total


def test_frequent_words_meet_error_bounds(spark, data_dir):
    exact_counts = dict(sql_rows(EXACT_WORD_COUNTS_SQL, data_dir))
    assert_frequent_words(
        approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_frequent_words_meet_error_bounds_with_many_rare_words(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    id_col = F.col("id")
    word_col = (
        F.when(id_col < 800, "early")
        .when(id_col % 499 == 0, "spread")
        .when(id_col % 1009 == 1, "rare")
        .otherwise(id_col.cast("string"))
    )
    lines_df = spark.range(400_000, numPartitions=5).select(word_col.alias("line"))
    exact_counts = dict(counting.word_count(lines_df).collect())
    assert_frequent_words(counting.frequent_words(lines_df).collect(), exact_counts)


@pytest.mark.parametrize(
    "query", [approx_delay_percentiles, approx_course_learners, approx_frequent_words]
)
def test_empty_input_returns_no_estimates(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
