"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordsieve.sources.workspace import new_run_dir

TEXTS_AT_ONCE = 2000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back. It is computed
    once, survives lost executors, and Spark knows its size in bytes, by which
    it decides between broadcast and shuffle joins."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_texts(df: DataFrame) -> None:
    """Let the session hand at most TEXTS_AT_ONCE rows to Python at a time. Its
    usual ten thousand are many megabytes of text in every worker."""
    conf = df.sparkSession.conf
    now = int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if not 0 < now <= TEXTS_AT_ONCE:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))
