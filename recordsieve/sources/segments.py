"""Tables that grow by whole segments.

An append writes a new folder and then adds one row to the table's manifest.
Only folders in the manifest count, so what an interrupted append leaves
behind is never read. Each segment has a label, and the first one with a label
stays: whoever repeats a step can append again without doubling its rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordsieve.sources.files import MANIFEST, table_exists, write_table


def paths(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder of each segment by its label, oldest first."""
    if not table_exists(spark, f"{table_dir}/{MANIFEST}"):
        return {}
    known: dict[str, str] = {}
    for row in sorted(spark.read.parquet(f"{table_dir}/{MANIFEST}").collect(), key=lambda r: r["seq"]):
        known.setdefault(row["label"], row["path"])
    return known


def append(df: DataFrame, table_dir: str, label: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Append ``df`` unless there is a segment with that label already. Returns
    whether it was appended."""
    spark = df.sparkSession
    if label in paths(spark, table_dir):
        return False
    path = f"{table_dir}/segment={time.time_ns()}-{uuid.uuid4().hex[:8]}"
    write_table(df, path, partition_by=partition_by)
    entry = spark.createDataFrame([(path, label, time.time_ns())], "path string, label string, seq bigint")
    write_table(entry.coalesce(1), f"{table_dir}/{MANIFEST}", "append")
    return True


def read(spark: SparkSession, table_dir: str, schema: StructType | str, label: str | None = None) -> DataFrame:
    """All rows, or those of the segment with ``label``. A table without
    segments is empty."""
    known = paths(spark, table_dir)
    wanted = list(known.values()) if label is None else [known[label]] if label in known else []
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*wanted).drop("segment")
