"""Shaping findings: the combined table, the review-queue record and the
split between repaired findings and those that need a reviewer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.presets.biochar import AUTO_FIXED, FLAGGED, QUEUE_SPEC

UNION_COLUMNS = ("rule_id", "rule_order", "sheet", "anomaly_type", "field", "record_id", "sheet_row",
                 "original_value", "action", "description")

QUEUE_COLUMNS = QUEUE_SPEC.columns


def union_findings(findings: DataFrame) -> DataFrame:
    """All findings in rule order columns, every finding kept."""
    return findings.select(*UNION_COLUMNS)


def format_findings(findings: DataFrame, detected_at: datetime) -> DataFrame:
    """The thirteen-field review-queue record.

    ``detected_at`` is the run's start, the same on every row. Repaired
    findings carry the repaired number as their suggested fix; the others
    ask for a correction at the source. Reviewer fields start empty.
    """
    fix = F.when(F.col("action") == AUTO_FIXED, F.col("suggested_value").cast("string")).otherwise(
        F.lit("Correct the value in the source sheet and re-run")
    )
    return findings.select(
        F.col("sheet").alias("Sheet"),
        F.col("anomaly_type"),
        F.col("description"),
        F.col("field").alias("Field"),
        F.col("original_value"),
        fix.alias("suggested_fix"),
        F.col("action"),
        F.col("record_id").alias("Record_ID"),
        F.lit(detected_at).cast("timestamp_ntz").alias("detected_at"),
        F.lit(None).cast("string").alias("Reviewed_By"),
        F.lit(None).cast("string").alias("Resolution"),
        F.lit(None).cast("timestamp_ntz").alias("Resolved_At"),
        F.col("sheet_row").cast("bigint").alias("row_index"),
    )


def split_by_action(findings: DataFrame) -> DataFrame:
    """Each finding once, with ``needs_review`` telling which side it is on."""
    return findings.select(
        "rule_id", "sheet", "field", "sheet_row", "action",
        (F.col("action") == FLAGGED).alias("needs_review"),
    )


def repaired(findings: DataFrame) -> DataFrame:
    return findings.where(F.col("action") == AUTO_FIXED)


def needing_review(findings: DataFrame) -> DataFrame:
    return findings.where(F.col("action") == FLAGGED)
