"""Validating again as source rows arrive.

The four source tables arrive as files in four landing folders. Each call of
:meth:`IncrementalValidator.run` is one trigger:

1. every table's new files are landed by its own streaming query (file
   source with a checkpoint, Parquet file sink with a commit log), parents
   before children, so each arriving row lands exactly once and a stopped
   query resumes from its last committed batch;
2. all rows landed so far are validated, as the daily job does;
3. findings whose queue key is not yet queued are appended under the run id
   of this landed state (``trigger-`` and the landed row counts, which only
   grow), so a restart with nothing new appends nothing twice;
4. one log row per table is appended for the trigger, once per run id.

Queue rows are never retracted when a later arrival makes a finding stop
being true; the queue records what was seen. Nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.operators import findings as fnd, reports
from recordsieve.operators.rules import all_findings, bag_key_stats
from recordsieve.presets.biochar import APPLIED_BAGS, BAGS, SOURCE_TABLES, SPECS, RuleConfig
from recordsieve.sources import sinks
from recordsieve.streaming.landing import arrivals

class IncrementalValidator:
    """State folders of one incremental validation deployment."""

    def __init__(self, spark: SparkSession, store_root: str, as_of: date, queue_base: DataFrame | None = None,
                 config: RuleConfig | None = None):
        self.spark = spark
        self.root = store_root
        self.cfg = config or RuleConfig(as_of=as_of)
        self.queue_dir = f"{store_root}/validation_queue"
        self.log_dir = f"{store_root}/trigger_log"
        self.landed_dir = f"{store_root}/landed"
        self.checkpoints = f"{store_root}/checkpoints"
        self.queue_base = queue_base

    def land(self, landing_dirs: dict[str, str], fmt: str = "parquet", max_files_per_trigger: int | None = None) -> None:
        """Land every table's files that arrived since the last trigger."""
        for name in SOURCE_TABLES:
            stream = arrivals(self.spark, landing_dirs[name], SPECS[name].schema, fmt, max_files_per_trigger)
            query = (stream.writeStream.format("parquet")
                     .option("checkpointLocation", f"{self.checkpoints}/{name}")
                     .trigger(availableNow=True)
                     .start(f"{self.landed_dir}/{name}"))
            query.awaitTermination()

    def landed(self) -> dict[str, DataFrame]:
        """All rows landed so far, read through each sink's commit log."""
        out = {}
        for name in SOURCE_TABLES:
            path = f"{self.landed_dir}/{name}"
            if sinks.table_exists(self.spark, path):
                out[name] = self.spark.read.schema(SPECS[name].schema).parquet(path)
            else:
                out[name] = self.spark.createDataFrame([], SPECS[name].schema)
        return out

    def validate(self) -> str:
        """Validate everything landed; returns the trigger's run id."""
        t = self.landed()
        counts = [r["n"] for r in _union([t[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
                                          for i, n in enumerate(SOURCE_TABLES)]).orderBy("i").collect()]
        run_id = "trigger-" + "-".join(str(c) for c in counts)
        moment = datetime.now()
        run_dir = f"{self.root}/runs/{run_id}/{uuid.uuid4().hex}"
        sinks.write_table(bag_key_stats(t[BAGS], t[APPLIED_BAGS]), f"{run_dir}/bag_stats")
        stats = self.spark.read.parquet(f"{run_dir}/bag_stats")
        sinks.write_table(all_findings(t, self.cfg, stats), f"{run_dir}/findings")
        found = self.spark.read.parquet(f"{run_dir}/findings")
        new = reports.new_findings(found, sinks.read_queue(self.spark, self.queue_dir, self.queue_base))
        sinks.append_to_queue(self.spark, self.queue_dir, fnd.format_findings(new, moment), run_id)
        sinks.append_log_rows(self.spark, self.log_dir, reports.run_log_by_rule(t, found, moment), run_id, self.cfg.as_of)
        return run_id

    def run(self, landing_dirs: dict[str, str], fmt: str = "parquet", max_files_per_trigger: int | None = None) -> str:
        """One trigger: land what has arrived, then validate. Call again
        later, or after a crash, to continue from the checkpoints."""
        self.land(landing_dirs, fmt, max_files_per_trigger)
        return self.validate()

    def appended(self) -> DataFrame:
        """Queue rows appended by triggers (not the earlier queue)."""
        q = sinks.read_queue(self.spark, self.queue_dir, with_run=True)
        return q.where(F.col(sinks.QUEUE_RUN_COLUMN).startswith("trigger-")).select(*fnd.QUEUE_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_validation(
    spark: SparkSession,
    landing_dirs: dict[str, str],
    store_root: str,
    as_of: date,
    queue_base: DataFrame | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run one trigger of the incremental validator over what has arrived
    and return the queue rows its triggers appended."""
    v = IncrementalValidator(spark, store_root, as_of, queue_base)
    v.run(landing_dirs, fmt)
    return v.appended()
