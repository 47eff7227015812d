"""Validation and reconciliation checks for delay record files."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.schemas import DELAY_RECORD_SCHEMA, ROUTE_COLUMNS
from layover.workspace import checkpoint_eagerly

SOURCE_STAGE = "source"


class AuditError(Exception):
    """Raised when the control totals of a converted copy differ from those of its source."""


def validate_xml_files(salvaged: DataFrame, documents: DataFrame) -> DataFrame:
    """Report good and bad record counts, completeness and total arrival delay for each XML file."""
    is_good = F.col("is_good")
    return (
        salvaged.unionByName(documents, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(is_good).alias("good_records"),
            F.count_if(~is_good).alias("bad_records"),
            (F.count_if("closes_root") > 0).alias("is_complete"),
            F.sum(F.when(is_good, F.col("arr_delay")).otherwise(0)).alias(
                "total_arr_delay"
            ),
        )
    )


def get_xml_errors(salvaged: DataFrame) -> DataFrame:
    """Return ``file_name``, ``reason`` and ``element`` for each bad record and each truncated file."""
    bad_records = salvaged.filter(~F.col("is_good")).select(
        "file_name", F.lit("bad_record"), "element"
    )
    files = salvaged.groupBy("file_name").agg(
        F.bool_or("closes_root").alias("is_complete")
    )
    truncated_files = files.filter(~F.col("is_complete")).select(
        "file_name", F.lit("cut_off"), F.lit(None)
    )
    return bad_records.union(truncated_files).toDF("file_name", "reason", "element")


def count_by_month(records: DataFrame) -> DataFrame:
    """Count delay records by calendar month across all years."""
    return records.groupBy("flight_month").agg(F.count("*").alias("record_count"))


def compute_control_totals(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the record count, delay totals and distinct route count per stage and year."""
    stage_dfs = [
        records.select(F.lit(stage).alias("stage"), *DELAY_RECORD_SCHEMA)
        for stage, records in stages.items()
    ]
    combined = functools.reduce(DataFrame.union, stage_dfs)
    return combined.groupBy("stage", "flight_year").agg(
        F.count("*").alias("record_count"),
        F.sum("arr_delay").alias("total_arr_delay"),
        F.sum("dep_delay").alias("total_dep_delay"),
        F.count_distinct(F.struct(*ROUTE_COLUMNS)).alias("route_count"),
    )


def audit_copies(source: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Return each copy's control totals, raising ``AuditError`` if any differ from the source's."""
    totals = checkpoint_eagerly(
        compute_control_totals({SOURCE_STAGE: source, **copies})
    )
    compare_cols = [name for name in totals.columns if name != "stage"]
    stages_by_totals = totals.groupBy(*compare_cols).agg(
        F.sort_array(F.collect_list("stage")).alias("stages")
    )
    mismatches = (
        stages_by_totals.filter(F.size("stages") <= len(copies))
        .orderBy("flight_year")
        .take(2)
    )
    if mismatches:
        raise AuditError(f"the stages disagree: {[row.asDict() for row in mismatches]}")
    return totals.filter(F.col("stage") != SOURCE_STAGE)
