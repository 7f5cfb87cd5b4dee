"""Applied bags against the weight that was on record when they were applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.functions.values import double_missing, not_blank, number
from recordsieve.operators.lookups import last_value_by_key
from recordsieve.operators.rules import relative_difference
from recordsieve.sources.workspace import stored


def known_weights(moments: DataFrame, bags: DataFrame) -> DataFrame:
    """For each distinct ``bag_id`` and ``Timestamp`` of ``moments``, the weight
    entered last up to then, as ``known_weight`` and ``known_at``.

    Every bag's time is cut into days. The last weight of each day is carried
    over to later ones, so even a bag that is weighed and applied all the time is
    ordered one day at a time, and over its days by one row for each."""
    weighed = bags.where(not_blank("bag_id") & F.col("Timestamp").isNotNull()).select("bag_id", "Timestamp", "sheet_row", number("weight").alias("weight"))
    entered = weighed.where("weight is not null").groupBy("bag_id", "Timestamp").agg(F.max_by("weight", "sheet_row").alias("known_weight"))
    known = F.struct(F.col("Timestamp").alias("known_at"), "known_weight")
    asked = moments.where(not_blank("bag_id") & F.col("Timestamp").isNotNull()).select("bag_id", "Timestamp").distinct()
    events = asked.withColumn("_known", F.lit(None).cast("struct<known_at:timestamp_ntz,known_weight:double>")).withColumn("_asked", F.lit(True))
    events = events.unionByName(entered.select("bag_id", "Timestamp", known.alias("_known"), F.lit(False).alias("_asked")))
    events = events.groupBy("bag_id", "Timestamp").agg(F.max("_known").alias("_known"), F.max("_asked").alias("_asked"))
    events = stored(events.withColumn("_day", F.to_date("Timestamp")), "weighing-events")

    days = events.groupBy("bag_id", "_day").agg(F.max("_known").alias("_last"))
    before = Window.partitionBy("bag_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("bag_id", "_day", F.max("_last").over(before).alias("_carried"))
    today = Window.partitionBy("bag_id", "_day").orderBy("Timestamp")
    found = events.withColumn("_now", F.max("_known").over(today)).where("_asked").join(carried, ["bag_id", "_day"])
    return found.select("bag_id", "Timestamp", F.coalesce("_now", "_carried").alias("_known")).select("bag_id", "Timestamp", "_known.known_weight", "_known.known_at")


def compare_weights(applied: DataFrame, bags: DataFrame, tolerance: float) -> DataFrame:
    """Each applied bag with the weight known at its time, the bag's final
    weight and a verdict: ``differed then`` points to a wrong scan, ``differs
    since`` to a bag that was weighed again later."""
    final = stored(last_value_by_key(bags).select("bag_id", F.col("weight").alias("final_weight")), "final-weights")
    known = stored(known_weights(applied, bags), "known-weights")
    rows = applied.select("sheet_row", "bag_id", "Timestamp", "bag_weight")
    rows = rows.join(known, ["bag_id", "Timestamp"], "left").join(final, "bag_id", "left")
    differs = lambda weight: F.coalesce(relative_difference("bag_weight", weight) > tolerance, F.lit(False))
    verdict = (
        F.when(double_missing("bag_weight") | F.col("final_weight").isNull(), "not comparable")
        .when(F.col("known_weight").isNull(), "not known yet")
        .when(differs("known_weight"), "differed then")
        .when(differs("final_weight"), "differs since")
        .otherwise("agrees")
    )
    return rows.select("sheet_row", "bag_id", "known_weight", "known_at", "final_weight", verdict.alias("verdict"))
