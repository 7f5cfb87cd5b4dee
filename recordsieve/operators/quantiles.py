"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a column of billions of rows. Here
equal values are counted first, so that a value held by a third of all rows is
one row from then on. The distinct values are sorted over all tasks, and
running counts tell which positions each one takes. The number of passes is
the same for any data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.sources.workspace import work_root


def exact_quantiles(df: DataFrame, group: str, value: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per group: ``n`` and one column ``q<pct>`` per quantile (e.g. ``q25``).

    Quantile q is the value at position (n - 1) x q of the ascending values,
    linearly interpolated between neighbours; equal neighbours, infinite ones
    included, give their own value. Rows whose group or value is null, or whose
    value is NaN, are left out."""
    work_root(df.sparkSession)
    values = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
    values = values.where(F.col("_g").isNotNull() & F.col("_v").isNotNull() & ~F.isnan("_v"))
    counted = values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    # The checkpoint freezes which partition each value was sorted into.
    placed = counted.orderBy("_g", "_v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    # A group has one row here for each partition that it reaches into.
    sums = placed.groupBy("_g", "_part").agg(F.sum("_c").alias("_rows"))
    whole = Window.partitionBy("_g")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_g", "_part", F.sum("_rows").over(whole).alias("n"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    upto = F.sum("_c").over(Window.partitionBy("_g", "_part").orderBy("_v"))
    ranges = placed.withColumn("_upto", upto).join(sums, ["_g", "_part"]).select(
        "_g", "_v", "n", (F.col("_before") + F.col("_upto") - F.col("_c")).alias("_from"), (F.col("_before") + F.col("_upto")).alias("_to"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_from") <= place) & (place < F.col("_to")), F.col("_v")))

    places = [(F.col("n") - 1) * F.lit(q) for q in qs]
    ends = [end for i, p in enumerate(places) for end in (at(F.floor(p)).alias(f"_low{i}"), at(F.ceil(p)).alias(f"_high{i}"))]
    found = ranges.groupBy("_g", "n").agg(*ends)

    def between(i: int, place: Column) -> Column:
        low, high, share = F.col(f"_low{i}"), F.col(f"_high{i}"), place - F.floor(place)
        return F.when(low == high, low).otherwise(low + (high - low) * share)

    return found.select(F.col("_g").alias(group), "n", *(between(i, p).alias(f"q{round(q * 100)}") for i, (q, p) in enumerate(zip(qs, places))))
