"""Judging bag scans as they arrive at an application.

The first valid scan of a produced bag is accepted; later ones repeat it or
conflict with it. Each micro-batch is judged with DataFrame operations against
the scans accepted before it, so a bag scanned over and over, even within one
batch, is reduced to its first scan before anything is joined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.functions.values import not_blank
from recordsieve.presets.biochar import APPLIED_BAGS_SPEC
from recordsieve.sources import segments, sinks
from recordsieve.streaming.landing import arrivals

VERDICTS = "sheet_row bigint, application_id string, bag_id string, verdict string"


def judge(scans: DataFrame, produced: DataFrame, accepted: DataFrame, work_dir: str) -> DataFrame:
    """The scans with a ``verdict``: ``no id``, ``unknown bag``, ``accepted``,
    ``repeat`` (the accepted scan has the same application) or ``conflict``.

    ``accepted`` holds earlier accepted scans. ``work_dir`` is a new folder for
    the accepted scan of each bag: as a written table it lets Spark split the
    join where one bag has very many scans."""
    scans = scans.select("sheet_row", "application_id", "bag_id")
    valid = not_blank("bag_id") & not_blank("application_id")
    first = scans.where(valid).groupBy("bag_id").agg(F.min_by(F.struct("sheet_row", "application_id"), "sheet_row").alias("_first"))
    known = first.join(produced.select("bag_id"), "bag_id", "left_semi")
    earlier = accepted.select("bag_id", F.struct("sheet_row", "application_id").alias("_earlier"))
    owners = known.join(earlier, "bag_id", "left").select("bag_id", F.coalesce("_earlier", "_first").alias("_owner"))
    sinks.write_table(owners, work_dir)
    judged = scans.where(valid).join(scans.sparkSession.read.schema(owners.schema).parquet(work_dir), "bag_id", "left")
    verdict = (
        F.when(F.col("_owner").isNull(), "unknown bag")
        .when(F.col("_owner.sheet_row") == F.col("sheet_row"), "accepted")
        .when(F.col("_owner.application_id") == F.col("application_id"), "repeat")
        .otherwise("conflict")
    )
    return judged.select("sheet_row", "application_id", "bag_id", verdict.alias("verdict")).unionByName(
        scans.where(~valid).withColumn("verdict", F.lit("no id")))


def read_verdicts(spark: SparkSession, store_root: str) -> DataFrame:
    """All verdicts so far."""
    return segments.read(spark, f"{store_root}/verdicts", VERDICTS)


def live_scan_check(spark: SparkSession, landing_dir: str, produced: DataFrame, store_root: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge every scan that has arrived in ``landing_dir`` since the last call
    and return all verdicts. Arrivals must follow ``sheet_row``.

    The store keeps the stream's checkpoint and the verdicts, one segment for
    each batch. After a stop, a batch that is there isn't judged again, and one
    that was only half written doesn't count."""
    def judge_batch(scans: DataFrame, batch: int) -> None:
        session, verdicts = scans.sparkSession, f"{store_root}/verdicts"
        if str(batch) in segments.paths(session, verdicts):
            return
        before = read_verdicts(session, store_root).where("verdict = 'accepted'")
        segments.append(judge(scans, produced, before, f"{store_root}/owners/{batch}-{uuid.uuid4().hex}"), verdicts, str(batch))

    query = (arrivals(spark, landing_dir, APPLIED_BAGS_SPEC.schema, fmt, max_files_per_trigger).writeStream
             .foreachBatch(judge_batch).option("checkpointLocation", f"{store_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_verdicts(spark, store_root)
