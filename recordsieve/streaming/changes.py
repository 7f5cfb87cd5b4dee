"""Validation whose work follows what has arrived, not what is stored.

Each arrival is filed under the production date in its ids. Rules that look at
one row judge the arriving rows only. Rules that compare rows are applied
again to the keys that the arrival touches: every stored row with such a bag
id, and every batch that is new or got bags. Bag weights are kept as one sum
for each batch and arrival, so old bags are never added up again. Dates that
hold no touched key are not read.

All that is written for an arrival carries its label, so after a stop it can be
done again from the start, and counts once.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.functions.values import not_blank, number
from recordsieve.operators import findings as fnd, reports, rules
from recordsieve.presets.biochar import APPLIED_BAGS, BAGS, BATCHES, SOURCE_TABLES, SPECS, RuleConfig
from recordsieve.sources import segments, sinks
from recordsieve.streaming.landing import arrivals

#: Ids that begin with no date are spread over so many parts.
UNDATED_PARTS = 64
# The id by which stored rows are found again.
_KEYS = {BATCHES: "activity_id", BAGS: "bag_id", APPLIED_BAGS: "bag_id"}
_SUMS = "activity_id string, _bag_total decimal(38,6), _bag_beyond double, _part string"


class ChangeValidator:
    """One store of arrivals and the review queue that they fill.

    ``date_chars`` of an id name the part it is filed under: 6 for its
    production day, 4 for the month. ``queue_base`` is a queue left by earlier
    runs, which is only read."""

    def __init__(self, spark: SparkSession, store_root: str, config: RuleConfig, queue_base: DataFrame | None = None, date_chars: int = 6):
        self.spark, self.root, self.config, self.queue_base, self.date_chars = spark, store_root, config, queue_base, date_chars
        self.queue = f"{store_root}/validation_queue"

    def _part(self, key: str) -> Column:
        other = F.concat(F.lit("other-"), F.pmod(F.xxhash64(key), F.lit(UNDATED_PARTS)).cast("string"))
        return F.when(F.col(key).rlike("^[0-9]{6}-"), F.substring(key, 1, self.date_chars)).otherwise(other)

    def _file(self, df: DataFrame, kind: str, key: str, label: str) -> None:
        parted = df.withColumn("_part", self._part(key)).hint("rebalance", "_part")
        segments.append(parted, f"{self.root}/{kind}", label, ("_part",))

    def _stored(self, kind: str, label: str | None = None) -> DataFrame:
        schema = _SUMS if kind == "sums" else f"{SPECS[kind].ddl}, _part string"
        return segments.read(self.spark, f"{self.root}/{kind}", schema, label)

    def _once(self, df: DataFrame, path: str) -> DataFrame:
        sinks.write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _touched(self, path: str, key: str, *keys: DataFrame) -> DataFrame:
        """Distinct ids that an arrival touches, as ``key``."""
        ids = reduce(DataFrame.union, keys).toDF(key).where(not_blank(key)).distinct()
        return self._once(ids.withColumn("_part", self._part(key)), path)

    def _rows(self, kind: str, key: str, touched: DataFrame) -> DataFrame:
        """All stored rows with a touched id, read from the parts that have one."""
        parts = [row[0] for row in touched.select("_part").distinct().collect()]
        return self._stored(kind).where(F.col("_part").isin(parts)).join(touched.select(key), key, "left_semi").drop("_part")

    def findings(self, label: str) -> DataFrame:
        """What the rules find in the rows of an arrival and in all rows that
        share a key with them."""
        run = f"{self.root}/runs/{label}-{uuid.uuid4().hex}"
        new = {name: self._stored(name, label).drop("_part") for name in SOURCE_TABLES}
        ids = self._touched(f"{run}/bag_ids", "bag_id", new[BAGS].select("bag_id"), new[APPLIED_BAGS].select("bag_id"))
        bags, applied = (self._rows(name, "bag_id", ids) for name in (BAGS, APPLIED_BAGS))
        stats = self._once(rules.bag_key_stats(bags, applied), f"{run}/bag_stats")

        made = self._touched(f"{run}/batch_ids", "activity_id", new[BATCHES].select("activity_id"), new[BAGS].select("production_id"))
        sums = self._rows("sums", "activity_id", made).groupBy("activity_id")
        sums = sums.agg(F.try_sum("_bag_total").cast("decimal(38,6)").alias("_bag_total"), F.sum("_bag_beyond").alias("_bag_beyond"))
        summed = self._rows(BATCHES, "activity_id", made).join(sums, "activity_id")

        parsed = new | {BAGS: new[BAGS].withColumn("_w", number("weight"))}
        found = [*rules.row_findings(parsed, self.config), *rules.keyed_findings(bags, applied, stats, summed, self.config)]
        return self._once(reduce(DataFrame.unionByName, found), f"{run}/findings")

    def validate(self, rows: dict[str, DataFrame], label: str) -> DataFrame:
        """Take in an arrival, given as new rows of each source table, and queue
        what is wrong and not queued yet. Returns the rows it queued. After a
        failure, call it again with the same label before the next arrival."""
        if label in segments.paths(self.spark, f"{self.root}/done"):
            return sinks.queued_by_run(self.spark, self.queue, label)
        for name in SOURCE_TABLES:
            self._file(rows[name], name, _KEYS.get(name, "activity_id"), label)
        self._file(rules.batch_sums(self._stored(BAGS, label)), "sums", "activity_id", label)
        new = reports.new_findings(self.findings(label), sinks.read_queue(self.spark, self.queue, self.queue_base))
        queued = sinks.append_to_queue(self.spark, self.queue, fnd.format_findings(new, datetime.now()), label)
        segments.append(self.spark.createDataFrame([(label,)], "label string"), f"{self.root}/done", label)
        return queued

    def run(self, landing_dirs: dict[str, str], fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
        """Validate all files that have arrived in the folders of the source
        tables since the last call. Returns every row queued so far."""
        parts = []
        for name in SOURCE_TABLES:
            stream = arrivals(self.spark, landing_dirs[name], SPECS[name].schema, fmt, max_files_per_trigger)
            columns = [F.struct("*") if other == name else F.lit(None).cast(SPECS[other].schema) for other in SOURCE_TABLES]
            parts.append(stream.select(F.lit(name).alias("sheet"), *(c.alias(o) for c, o in zip(columns, SOURCE_TABLES))))

        def take_in(batch: DataFrame, number: int) -> None:
            rows = {name: batch.where(F.col("sheet") == name).select(f"{name}.*") for name in SOURCE_TABLES}
            self.validate(rows, f"arrival-{number}")

        query = (reduce(DataFrame.unionByName, parts).writeStream.foreachBatch(take_in)
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return sinks.read_queue(self.spark, self.queue)
