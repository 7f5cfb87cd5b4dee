"""Plain reads and writes of table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The subfolder of a table that lists which of its folders count.
MANIFEST = "manifest"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system the path
    belongs to (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = (),
                fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write a table, as Parquet unless told otherwise. The default mode refuses to write over anything: every
    folder a job writes is either new or an append target."""
    writer = df.write.mode(mode).format(fmt).options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
