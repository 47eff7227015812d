"""Aggregations over course enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.relational import top_per_group

# 2**14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14


def user_course_count(enrolments: DataFrame) -> DataFrame:
    """Count enrolment records per learner, including duplicates."""
    return enrolments.groupBy("uid").agg(F.count("*").alias("enrolment_count"))


def _filter_nonempty_ids(enrolments: DataFrame) -> DataFrame:
    return enrolments.filter((F.col("uid") != "") & (F.col("course_id") != ""))


def top_courses_by_district(enrolments: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` courses in each district by number of distinct learners."""
    course_counts = (
        _filter_nonempty_ids(enrolments)
        .groupBy("district", "course_id")
        .agg(
            F.count_distinct("uid").alias("learners"),
            F.count("*").alias("enrolment_count"),
        )
    )
    top_courses = top_per_group(
        course_counts, ["district"], [F.desc("learners"), "course_id"], count
    )
    return top_courses.select(
        "district", "place", "course_id", "learners", "enrolment_count"
    )


def related_courses(enrolments: DataFrame, count: int = 5) -> DataFrame:
    """Return each course's top ``count`` related courses by number of distinct shared learners.

    Each learner is reduced to a course set, bounded by the catalogue size, and identical sets are
    collapsed into one weighted row. Pair counts are aggregated map-side, so each task shuffles at
    most one partial sum per course pair, regardless of the number of learners.
    """
    learner_courses = (
        _filter_nonempty_ids(enrolments)
        .groupBy("uid")
        .agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
    )
    pair_counts = (
        learner_courses.filter(F.size("courses") > 1)
        .groupBy("courses")
        .count()
        .withColumn("course_id", F.explode("courses"))
        .withColumn("related_course_id", F.explode("courses"))
        .filter(F.col("course_id") != F.col("related_course_id"))
        .groupBy("course_id", "related_course_id")
        .agg(F.sum("count").alias("shared_learners"))
    )
    top_related = top_per_group(
        pair_counts,
        ["course_id"],
        [F.desc("shared_learners"), "related_course_id"],
        count,
    )
    return top_related.select(
        "course_id", "place", "related_course_id", "shared_learners"
    )


def approx_course_learners(enrolments: DataFrame) -> DataFrame:
    """Estimate distinct ``learners`` per course, plus a grand total row with a null ``course_id``.

    The total is the union of the per-course sketches, so the input is scanned only once.
    """
    course_sketches = (
        _filter_nonempty_ids(enrolments)
        .groupBy("course_id")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("uid", SKETCH_BITS).alias("sketch"),
        )
    )
    return course_sketches.rollup("course_id").agg(
        F.sum("lines").alias("enrolment_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("learners"),
    )
