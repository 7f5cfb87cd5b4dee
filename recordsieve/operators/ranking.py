"""A global row number (1, 2, ... in a total order) without a window over
all rows in one task.

The rows are range-partitioned and sorted by Spark, each row takes
``monotonically_increasing_id`` (partition index in the high bits,
position in the partition in the low bits) and the result is
checkpointed, so the ids are frozen. Rows per partition are then counted
(one number per partition), turned into offsets, and added back with a
broadcast of that small table: its size is bounded by the number of
partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.sources.workspace import work_root

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus ``name``: 1-based position in ``order``, which must be a
    total order (add a unique column as the last tie-break)."""
    work_root(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (
        ids.withColumn("_part", part)
        .join(F.broadcast(offsets.select("_part", "_off", "_first")), "_part")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_mid", "_part", "_off", "_first")
    )
