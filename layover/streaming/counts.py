"""Streaming word and enrolment counts, backed by Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.operators.counting import word_count
from layover.operators.relational import top_n
from layover.sources.enrolments import parse_enrolments
from layover.sources.keyed_table import KeyedTable
from layover.sources.versions import VersionStore
from layover.streaming import running
from layover.streaming.running import TriggerConfig


def stream_top_words(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
    count: int = 100,
) -> DataFrame:
    """Maintain a ranking of the most frequent words in a text stream.

    Counts never decrease, so a word can only enter the ranking in a batch that contains it. Each
    batch therefore ranks only its own words and the previous top words, not the whole vocabulary.
    """
    word_counts = word_count(running.stream_lines(spark, input_path, pace))
    ranking_store = VersionStore(spark, output_path)
    schema = "place int, word string, occurrences bigint"

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        previous_top_words = running.read_latest_version(
            spark, ranking_store, schema
        ).drop("place")
        candidates = updated_counts.union(previous_top_words).groupBy("word")
        candidates = candidates.agg(F.max("occurrences").alias("occurrences"))
        running.publish_report(
            top_n(candidates, [F.desc("occurrences"), "word"], count),
            ranking_store,
            batch_id,
        )

    running.run_aggregation(word_counts, "update", process_batch, output_path, pace)
    return running.read_latest_version(spark, ranking_store, schema)


def stream_enrolment_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain deduplicated enrolment counts per course and day.

    There is no watermark, so late data is always accepted and every enrolment stays in state.
    """
    group_keys = ["select_date", "course_id"]
    enrolments = parse_enrolments(running.stream_lines(spark, input_path, pace))
    # Unlike dropDuplicates, an aggregation deduplicates within each task before the shuffle. All
    # rows in a batch share one timestamp, so an enrolment is new if its min and max are equal.
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated = (
        enrolments.withColumn("batch_time", F.current_timestamp())
        .groupBy(*group_keys, "uid", "term_id")
        .agg(is_new.cast("long").alias("enrolment_count"))
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(
            F.sum("enrolment_count").alias("enrolment_count")
        )

    new_enrolments = deduplicated.filter(F.col("enrolment_count") > 0).select(
        *group_keys, "enrolment_count"
    )
    table = KeyedTable(spark, output_path, group_keys, new_enrolments.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(sum_counts(table.with_stored_rows(sum_counts(batch))), batch_id)

    running.run_aggregation(new_enrolments, "update", process_batch, output_path, pace)
    return table.read().select("course_id", "select_date", "enrolment_count")
