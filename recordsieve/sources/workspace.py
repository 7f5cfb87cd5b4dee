"""Where a job may write: the shared folder the cluster names in
``spark.checkpoint.dir``.

On a cluster that setting must point at shared storage every executor can
reach. Only a local session without it gets a fresh private folder, so that
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder, making sure checkpoints also go there."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="recordsieve-")
        else:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared work folder and read it back: it is computed
    once, survives lost executors, and joins to it can be split where a key is
    very frequent."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
