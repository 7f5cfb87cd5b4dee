"""Writing results: cleaned tables, the review queue, the run log and text
exports.

The queue and the log grow beside an existing table that is only ever read:
the current queue is that table plus the appended segments, so starting a
store copies nothing. The rows that a run queues are one segment under the
run's id (see :mod:`recordsieve.sources.segments`), so they are there whole or
not at all, and a retried run never queues them twice. Log rows have a
``run_id`` for the same reason.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.functions.values import number
from recordsieve.operators.findings import QUEUE_COLUMNS
from recordsieve.presets.biochar import BAGS, BAGS_SPEC, QUEUE_SPEC, RUN_LOG_SPEC, SOURCE_TABLES, SPECS, TableSpec
from recordsieve.sources import segments
from recordsieve.sources.files import MANIFEST, table_exists, write_table

LOG_COLUMNS = RUN_LOG_SPEC.columns
QUEUE_RUN_COLUMN = "queued_by"
SEED_RUN = "seed"
_APPENDED = f"{QUEUE_SPEC.ddl}, {QUEUE_RUN_COLUMN} string"


# ------------------------------------------------------- versioned tables
#
# A table that each run replaces is kept as versions: every run writes a new
# folder and then appends one row to the table's manifest. Readers follow the
# manifest to the newest version, so replacing never deletes anything and a
# run that fails before its manifest row leaves the current version in place.

def write_version(df: DataFrame, table_dir: str, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the new current version of ``table_dir``; returns it
    read back."""
    return df.sparkSession.read.parquet(new_version(df, table_dir, label, partition_by=partition_by))


def new_version(df: DataFrame, table_dir: str, label: str, **form) -> str:
    """Write ``df`` as the new current version of ``table_dir``, in the form
    that the other arguments give :func:`write_table`; returns its folder."""
    spark = df.sparkSession
    path = f"{table_dir}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    write_table(df, path, **form)
    entry = spark.createDataFrame([(path, label, time.time_ns())], "path string, label string, seq bigint")
    write_table(entry, f"{table_dir}/{MANIFEST}", "append")
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    if not table_exists(spark, f"{table_dir}/{MANIFEST}"):
        return None
    newest = spark.read.parquet(f"{table_dir}/{MANIFEST}").orderBy(F.col("seq").desc()).limit(1).collect()
    return newest[0]["path"] if newest else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a versioned table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no version written under {table_dir}")
    return spark.read.parquet(path)


def write_cleaned(spark: SparkSession, cleaned: dict[str, DataFrame], out_dir: str,
                  expected: dict[str, int] | None = None) -> DataFrame:
    """Replace each cleaned table with a new version (never append, never
    delete the old one), read it back and check the row count. Returns
    ``table_name, rows`` as read back."""
    names = {source: SPECS[source].cleaned_name for source in SOURCE_TABLES}
    # The four writes are independent jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {s: pool.submit(write_version, cleaned[s], f"{out_dir}/{n}", n) for s, n in names.items()}
        written = {s: f.result() for s, f in futures.items()}
    parts = [written[s].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for s, n in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    got = {r["table_name"]: r["rows"] for r in out.collect()}
    if expected is not None:
        for s, n in names.items():
            if got[n] != expected[s]:
                raise RuntimeError(f"{n}: wrote {got[n]} rows, expected {expected[s]}")
    return spark.createDataFrame([(n, got[n]) for n in names.values()], "table_name string, rows bigint")


# ------------------------------------------------------------------- queue

def _segments(spark: SparkSession, queue_dir: str) -> str:
    """Where rows are appended: beside the rebuilt queue, if there is one."""
    return f"{current_version(spark, queue_dir) or queue_dir}-segments"


def read_queue(spark: SparkSession, queue_dir: str, base: DataFrame | None = None, with_run: bool = False) -> DataFrame:
    """The current queue: ``base`` (an existing queue table, read only, never
    copied) plus every segment appended to ``queue_dir``. A rebuilt queue
    hides both ``base`` and what was appended before it."""
    out = segments.read(spark, _segments(spark, queue_dir), _APPENDED)
    if rebuilt := current_version(spark, queue_dir):
        out = spark.read.schema(_APPENDED).parquet(rebuilt).unionByName(out)
    elif base is not None:
        out = base.select(*QUEUE_COLUMNS, F.lit(SEED_RUN).alias(QUEUE_RUN_COLUMN)).unionByName(out)
    return out if with_run else out.select(*QUEUE_COLUMNS)


def append_to_queue(spark: SparkSession, queue_dir: str, new_rows: DataFrame, run_id: str) -> DataFrame:
    """Append queue-record rows as the segment of ``run_id``. If this run id
    has appended already (a retry after a later failure), nothing is written.
    Returns the rows that are queued under it, read back."""
    rows = new_rows.select(*QUEUE_COLUMNS, F.lit(run_id).alias(QUEUE_RUN_COLUMN))
    segments.append(rows, _segments(spark, queue_dir), run_id)
    return queued_by_run(spark, queue_dir, run_id)


def queued_by_run(spark: SparkSession, queue_dir: str, run_id: str) -> DataFrame:
    return segments.read(spark, _segments(spark, queue_dir), _APPENDED, run_id).select(*QUEUE_COLUMNS)


def replace_queue(queue_dir: str, rows: DataFrame, run_id: str) -> DataFrame:
    """Make ``rows`` the whole queue. Later runs append to it; earlier rows
    and their reviewer edits stay on disk but no longer count."""
    queue = rows.select(*QUEUE_COLUMNS, F.lit(run_id).alias(QUEUE_RUN_COLUMN))
    return write_version(queue, queue_dir, run_id, (QUEUE_RUN_COLUMN,)).select(*QUEUE_COLUMNS)


# --------------------------------------------------------------------- log

def read_log(spark: SparkSession, log_dir: str, base: DataFrame | None = None, columns=LOG_COLUMNS) -> DataFrame:
    """The whole log: ``base`` (earlier rows, read only) plus the rows
    appended under ``log_dir``."""
    parts = [base.select(*columns)] if base is not None else []
    if table_exists(spark, log_dir):
        parts.append(spark.read.parquet(log_dir).select(*columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_log_rows(spark: SparkSession, log_dir: str, rows: DataFrame, run_id: str, run_date) -> bool:
    """Append rows of any log shape (summary or per-rule form) to a log
    folder partitioned by run date; idempotent per run id (the check reads
    only that date's partition). Returns whether rows were written."""
    if table_exists(spark, log_dir):
        logged = (spark.read.parquet(log_dir)
                  .where((F.col("run_date") == F.lit(run_date)) & (F.col("run_id") == run_id)).limit(1).count())
        if logged:
            return False
    # One file, which is there or not.
    write_table(rows.withColumn("run_id", F.lit(run_id)).withColumn("run_date", F.lit(run_date)).repartition(1),
                log_dir, "append", ("run_date",))
    return True


# -------------------------------------------------------------- text sinks

BAG_TEXT_COLUMNS = BAGS_SPEC.columns


def conform_columns(df: DataFrame, columns: tuple[str, ...] = BAG_TEXT_COLUMNS, spec: TableSpec = BAGS_SPEC) -> DataFrame:
    """Project a source table's rows, by default bags, onto the fixed output list for a text sink: the
    timestamp as ``yyyy-MM-dd HH:mm:ss`` text, a bag's weight parsed, absent
    columns present and null, internal columns dropped."""
    types = {f.name: f.dataType for f in spec.schema.fields}
    out = []
    for c in columns:
        weight = spec.name == BAGS and c == "weight"
        if c not in df.columns:
            t = "double" if weight else ("string" if c == "Timestamp" else types[c].simpleString())
            out.append(F.lit(None).cast(t).alias(c))
        elif c == "Timestamp":
            out.append(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c))
        elif weight:
            out.append(number(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)

