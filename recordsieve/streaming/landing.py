"""Landing arriving files into tables with Structured Streaming.

A file source with a checkpoint records which files each micro-batch took,
and the Parquet file sink commits each batch atomically in its own log, so
after a stop or a lost executor the query restarts from its last committed
batch: every arriving row lands exactly once. Corrupt or malformed files
fail the trigger (``ignoreCorruptFiles`` stays off) instead of being
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordsieve.presets.biochar import BAGS_SPEC


def arrivals(spark: SparkSession, landing_dir: str, schema: StructType, fmt: str = "parquet",
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving in ``landing_dir``, read with
    the declared schema (nothing inferred)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def land_arrivals(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every file that has arrived so far (``availableNow``) into
    ``table_dir``, partitioned by landing date, and return the landed table.

    Each row gets ``landed_at``. Rerunning after a stop continues from the
    checkpoint; rows repeated in content but not in ``sheet_row`` all stay.
    """
    schema = BAGS_SPEC.schema if schema is None else schema
    stream = arrivals(spark, landing_dir, schema, fmt, max_files_per_trigger)
    landed_at = F.current_timestamp().cast("timestamp_ntz")
    out = stream.withColumn("landed_at", landed_at).withColumn("landing_date", F.to_date(landed_at))
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("landing_date")
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
    return read_landed(spark, table_dir, schema)


def read_landed(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The landed table with its declared columns and ``landed_at``. Read
    through the sink's commit log, so files of an unfinished batch are never
    seen."""
    names = BAGS_SPEC.columns if schema is None else schema.fieldNames()
    return spark.read.parquet(table_dir).select(*names, "landed_at")
