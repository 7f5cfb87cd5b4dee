"""End-to-end jobs: the scheduled daily run, the one-shot full rebuild and
the detect-only run.

Each job reads the source tables (a missing one fails the run before any
write), computes the findings once and writes them to the run's own folder.
That written table is what every later step reads, so the rule plans run
once per job and a lost executor only costs the current stage, not the
whole lineage.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.functions.values import number
from recordsieve.operators import analytics, findings as fnd, reports, routing
from recordsieve.operators.queue import review_outcomes
from recordsieve.operators.rules import all_findings, bag_key_stats
from recordsieve.presets.biochar import APPLIED_BAGS, BAGS, QUEUE, RUN_LOG, SOURCE_TABLES, SPECS, RuleConfig, default_config
from recordsieve.sources import segments, sinks
from recordsieve.sources.tables import read_table, read_table_set


@dataclass
class Store:
    """Where a deployment keeps its outputs."""

    root: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def queue(self) -> str:
        return f"{self.root}/{QUEUE}"

    @property
    def log(self) -> str:
        return f"{self.root}/{RUN_LOG}"

    @property
    def alerts(self) -> str:
        """Digests and previews, one segment for each run that queued something."""
        return f"{self.root}/alerts"

    @property
    def summary_log(self) -> str:
        return f"{self.root}/run_summary_log"

    def run_dir(self, run_id: str) -> str:
        """A new folder for one attempt of a run: a retry never writes into
        (or clears) what an earlier attempt left."""
        return f"{self.root}/runs/{run_id}/{uuid.uuid4().hex}"


def new_run_id(kind: str, moment: datetime) -> str:
    """An id for one run; two runs never share one by chance."""
    return f"{kind}-{moment.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and read it back."""
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def compute_findings(t: dict[str, DataFrame], cfg: RuleConfig, run_dir: str) -> DataFrame:
    """All findings, written to the run's folder. So are the statistics of
    each bag id, which several rules join to."""
    stats = materialize(bag_key_stats(t[BAGS], t[APPLIED_BAGS]), f"{run_dir}/bag_stats")
    return materialize(all_findings(t, cfg, stats), f"{run_dir}/findings")


def cleaned_tables(t: dict[str, DataFrame], findings: DataFrame, remove: bool = True) -> dict[str, DataFrame]:
    """Each source table's kept rows (or all rows when ``remove`` is off),
    bag weight parsed, with a cleaning note."""
    if remove:
        return {name: routing.kept_table(t[name], name, findings) for name in SOURCE_TABLES}
    out = {}
    for name in SOURCE_TABLES:
        df = t[name]
        if name == BAGS:
            df = df.withColumn("weight", number("weight"))
        out[name] = df.withColumn("_cleaning_note", F.lit("Not removed: detection only"))
    return out


def expected_kept(t: dict[str, DataFrame], findings: DataFrame) -> dict[str, int]:
    rows = reports.before_after_counts(t, findings).collect()
    return {r["sheet"]: r["cleaned_rows"] for r in rows}


def daily_validation_run(spark: SparkSession, source_dir: str, store_root: str, *args, **settings) -> DataFrame:
    """The scheduled daily job: :func:`validate_and_clean`, of which it takes
    all arguments. Returns this run's four log rows."""
    return validate_and_clean(spark, source_dir, store_root, *args, **settings)[1]


def validate_and_clean(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    as_of: date | None = None,
    queue_base: DataFrame | None = None,
    run_moment: datetime | None = None,
    config: RuleConfig | None = None,
    run_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A whole validation. Returns its findings and its four log rows.

    Steps: validate; replace the cleaned tables with the rows routing keeps;
    append unseen findings to the queue; append the log rows; write the
    alert digest (and a five-row preview) when something new was queued.
    A later run the same day queues what is new since. To retry a failed run
    without doubling its rows, pass its ``run_id`` again. ``config`` sets the
    site's own thresholds, allowed types and treatment of repeated bags. ``queue_base`` is the queue earlier runs left
    (read only); this job's rows are appended beside it in the store.
    """
    cfg = config or default_config(as_of)
    moment = run_moment or datetime.now()
    store = Store(store_root)
    t = read_table_set(spark, source_dir)
    run_id = run_id or new_run_id("daily", moment)
    run_dir = store.run_dir(run_id)

    found = compute_findings(t, cfg, run_dir)
    sinks.write_cleaned(spark, cleaned_tables(t, found), store.cleaned, expected_kept(t, found))

    new = reports.new_findings(found, sinks.read_queue(spark, store.queue, queue_base))
    queued = sinks.append_to_queue(spark, store.queue, fnd.format_findings(new, moment), run_id)

    log_rows = materialize(reports.run_log_by_rule(t, found, moment), f"{run_dir}/log_rows")
    sinks.append_log_rows(spark, store.log, log_rows, run_id, cfg.as_of)

    # By what the run has queued in all its attempts, so that a retry sends
    # the alert which a failed attempt still owed, and no second one.
    new_count = queued.agg(F.count(F.lit(1)).alias("new_findings"))
    if new_count.first()["new_findings"] > 0:
        segments.append(reports.review_preview(found, 5), f"{store.alerts}/preview", run_id)
        segments.append(reports.alert_digest(found, new_count), f"{store.alerts}/digest", run_id)
    return found, log_rows


def apply_review_decisions(spark: SparkSession, t: dict[str, DataFrame], queue: DataFrame, store_root: str, config: RuleConfig) -> DataFrame:
    """Replace the cleaned tables by the rows that validation keeps and those
    whose every removing finding a reviewer has approved. Returns one row for
    each row that validation removes, see :func:`review_outcomes`."""
    store = Store(store_root)
    run_dir = store.run_dir(new_run_id("review", datetime.now()))
    found = compute_findings(t, config, run_dir)
    outcomes = materialize(review_outcomes(found, queue), f"{run_dir}/outcomes")
    released = outcomes.where("released")
    kept = cleaned_tables(t, found)
    sinks.write_cleaned(spark, {n: kept[n].unionByName(routing.released_table(t[n], n, released)) for n in SOURCE_TABLES}, store.cleaned)
    return outcomes


def full_rebuild_run(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    as_of: date | None = None,
    run_moment: datetime | None = None,
    config: RuleConfig | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The one-shot batch job. Returns the new queue: every finding in
    queue-record form; earlier queue contents (and reviewer edits) are
    replaced."""
    started = time.time()
    cfg = config or default_config(as_of)
    moment = run_moment or datetime.now()
    store = Store(out_root)
    t = read_table_set(spark, source_dir)
    run_id = run_id or new_run_id("rebuild", moment)
    run_dir = store.run_dir(run_id)

    found = compute_findings(t, cfg, run_dir)
    queue = sinks.replace_queue(store.queue, fnd.format_findings(found, moment), run_id)
    sinks.write_cleaned(spark, cleaned_tables(t, found), store.cleaned, expected_kept(t, found))

    summary = reports.run_log_summary(t, found, moment, int(time.time() - started))
    sinks.append_log_rows(spark, store.summary_log, summary, run_id, cfg.as_of)

    cleaned = {name: sinks.read_current(spark, f"{store.cleaned}/{spec}") for name, spec in _cleaned_names().items()}
    for name, df in (
        ("yield_by_feedstock", analytics.yield_by_feedstock(cleaned["biochar_production"])),
        ("batch_detail", analytics.batch_detail(cleaned["biochar_production"])),
        ("application_mix", analytics.application_mix(cleaned["biochar_application"])),
    ):
        sinks.write_version(df, f"{out_root}/reports/{name}", run_id)
    return queue


def _cleaned_names() -> dict[str, str]:
    return {name: SPECS[name].cleaned_name for name in SOURCE_TABLES}


def detect_only_run(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    as_of: date | None = None,
    queue_base: DataFrame | None = None,
    run_moment: datetime | None = None,
    config: RuleConfig | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate and queue without removing rows. Returns the four summary
    log rows. A failed run still logs one row with its error, then raises."""
    started = time.time()
    cfg = config or default_config(as_of)
    moment = run_moment or datetime.now()
    store = Store(store_root)
    run_id = run_id or new_run_id("detect", moment)
    run_dir = store.run_dir(run_id)
    try:
        t = read_table_set(spark, source_dir)
        found = compute_findings(t, cfg, run_dir)
        new = reports.new_findings(found, sinks.read_queue(spark, store.queue, queue_base))
        sinks.append_to_queue(spark, store.queue, fnd.format_findings(new, moment), run_id)
        sinks.write_cleaned(spark, cleaned_tables(t, found, remove=False), store.cleaned,
                            {r["sheet"]: r["input_rows"] for r in reports.before_after_counts(t, found).collect()})
        summary = materialize(reports.run_log_summary(t, found, moment, int(time.time() - started)), f"{run_dir}/summary")
        sinks.append_log_rows(spark, store.summary_log, summary, run_id, cfg.as_of)
        return summary
    except Exception as exc:
        failed = reports.failed_run_row(spark, moment, int(time.time() - started), f"{type(exc).__name__}: {exc}")
        sinks.append_log_rows(spark, store.summary_log, failed, f"{run_id}-failed-{moment.strftime('%H%M%S')}", cfg.as_of)
        raise


def stored_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review queue kept beside the sources."""
    return read_table(spark, source_dir, QUEUE)
