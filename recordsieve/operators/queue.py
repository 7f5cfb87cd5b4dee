"""Reports over the review queue and the run log that earlier runs left.

Reviewers type resolutions by hand, so a resolution is compared trimmed and
in lower case, and a blank one means the finding is still open.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.values import trim_spaces
from recordsieve.operators.routing import removing_findings
from recordsieve.presets.biochar import AUTO_FIXED, SOURCE_TABLES, SPECS

RESOLUTIONS = ("approved", "rejected", "corrected")
_EPOCH = datetime(1970, 1, 1)


def normalized_resolution(col="Resolution") -> Column:
    """Trimmed, lower-cased resolution; null when blank."""
    r = F.lower(trim_spaces(F.col(col) if isinstance(col, str) else col))
    return F.when(r != F.lit(""), r)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def review_backlog(queue: DataFrame) -> DataFrame:
    """Per table and anomaly type: open items, each resolution and the
    oldest open finding. The five counts add up to the group's rows."""
    res = normalized_resolution()
    return queue.groupBy("Sheet", "anomaly_type").agg(
        _count_if(res.isNull()).alias("open_items"),
        *[_count_if(res == F.lit(r)).alias(r) for r in RESOLUTIONS],
        _count_if(res.isNotNull() & ~res.isin(*RESOLUTIONS)).alias("other_resolution"),
        F.min(F.when(res.isNull(), F.col("detected_at"))).alias("oldest_open"),
    )


def queue_trend(queue: DataFrame) -> DataFrame:
    """Queued rows per detection day and anomaly type."""
    return queue.groupBy(F.to_date("detected_at").alias("day"), "anomaly_type").agg(
        F.count(F.lit(1)).alias("queued"),
        _count_if(F.col("action") == AUTO_FIXED).alias("auto_fixed"),
        _count_if(normalized_resolution().isNull()).alias("open"),
    )


def _micros(col: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(col))


def known_record_ids(t: dict[str, DataFrame]) -> DataFrame:
    """Every distinct record id of the four source tables."""
    parts = [t[n].select(F.col(SPECS[n].record_key).alias("Record_ID")) for n in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("Record_ID").isNotNull()).distinct()


def resolutions_by_key(queue: DataFrame) -> DataFrame:
    """Each queue key (null is a key value of its own) with how often and when
    it was queued and its latest resolution.

    The latest resolution is chosen in the same aggregate with ``min_by``
    over (newest detection, newest resolution time, smallest value), so no
    window or second pass over the queue is needed.
    """
    res = normalized_resolution()
    never = F.lit(2**62)
    pick = F.struct(
        (-_micros("detected_at")).alias("a"),
        F.coalesce(-_micros("Resolved_At"), never).alias("b"),
        res.alias("c"),
    )
    return queue.groupBy("Sheet", "anomaly_type", "Record_ID").agg(
        F.count(F.lit(1)).alias("times_queued"),
        F.min("detected_at").alias("first_detected"),
        F.max("detected_at").alias("last_detected"),
        F.min_by(res, F.when(res.isNotNull(), pick)).alias("latest_resolution"),
    )


def queue_current_view(queue: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """One line per queue key, telling too whether its record still exists."""
    ids = known_record_ids(t).withColumn("_exists", F.lit(True))
    return resolutions_by_key(queue).join(ids, "Record_ID", "left").select(
        "Sheet", "anomaly_type", "Record_ID", "times_queued", "first_detected", "last_detected", "latest_resolution",
        F.coalesce("_exists", F.lit(False)).alias("record_exists"),
    )


def review_outcomes(findings: DataFrame, queue: DataFrame) -> DataFrame:
    """For each source row that findings remove: how many do, how many of them
    a reviewer has approved, and whether that releases the row, which takes
    all. The latest resolution of a finding's queue key counts; a finding
    without a record id cannot be approved."""
    approved = resolutions_by_key(queue).where(F.col("latest_resolution") == "approved").select(
        F.col("Sheet").alias("sheet"), "anomaly_type", F.col("Record_ID").alias("record_id"), F.lit(1).alias("_approved"))
    removing = removing_findings(findings).select("sheet", "anomaly_type", "record_id", "sheet_row")
    keys = ["sheet", "anomaly_type", "record_id"]
    # Findings without a record id stay out of the join on it.
    judged = removing.where("record_id is not null").join(approved, keys, "left").unionByName(
        removing.where("record_id is null").withColumn("_approved", F.lit(None).cast("int")))
    counts = judged.groupBy("sheet", "sheet_row").agg(F.count(F.lit(1)).alias("findings"), F.count("_approved").alias("approved"))
    return counts.withColumn("released", F.col("findings") == F.col("approved"))


def queue_recheck(queue: DataFrame, findings: DataFrame) -> DataFrame:
    """Each queue key with its open queue rows and today's findings, and what
    they mean: ``open``, ``closable`` (corrected at source), ``recurring``
    (reviewed, yet still wrong) or ``closed``.

    Both sides are added up in one aggregate, so that a record id with very
    many findings needs no join."""
    none = F.lit(0)
    queued = queue.select("Sheet", "anomaly_type", "Record_ID", F.lit(1).alias("_queued"),
                          normalized_resolution().isNull().cast("int").alias("_open"), none.alias("_found"))
    found = findings.select(F.col("sheet").alias("Sheet"), "anomaly_type", F.col("record_id").alias("Record_ID"),
                            none.alias("_queued"), none.alias("_open"), F.lit(1).alias("_found"))
    counts = queued.unionByName(found).groupBy("Sheet", "anomaly_type", "Record_ID").agg(
        F.max("_queued").alias("_queued"), F.sum("_open").alias("open_items"), F.sum("_found").alias("findings_now"))
    still, wrong = F.col("open_items") > 0, F.col("findings_now") > 0
    status = F.when(still & wrong, "open").when(still, "closable").when(wrong, "recurring").otherwise("closed")
    return counts.where("_queued > 0").select("Sheet", "anomaly_type", "Record_ID", "open_items", "findings_now", status.alias("status"))


def run_log_trend(log: DataFrame) -> DataFrame:
    """Monthly totals per table; a row logged twice by a retried run counts
    once."""
    return (
        log.distinct()
        .groupBy(F.trunc("Run_Timestamp", "month").alias("month"), F.col("Sheet_Processed").alias("sheet"))
        .agg(
            F.count_distinct("Run_Timestamp").alias("runs"),
            F.sum("Records_In").alias("records_in"),
            F.sum("Records_Clean").alias("records_clean"),
            F.sum("Records_Flagged").alias("records_flagged"),
        )
        .withColumn("flagged_share", F.try_divide(F.col("records_flagged").cast("double"), F.col("records_in").cast("double")))
    )
