"""Writing jobs: idempotent appends, reruns, failures and read-back checks."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from recordsieve.operators import findings as fnd, reports, rules
from recordsieve.plans import jobs
from recordsieve.presets.biochar import QUEUE, RuleConfig
from recordsieve.sources import sinks
from recordsieve.sources.tables import MissingTableError, read_table, read_table_set, scan_summary

AS_OF = date(2025, 6, 30)


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_summary_and_missing_table(spark, src, tmp_path):
    rows = {r["table_name"]: (r["rows"], r["columns"]) for r in scan_summary(read_table_set(spark, src)).collect()}
    assert rows["bag_production"][1] == 13 and rows["biochar_production"][1] == 24
    for name in ("biochar_production", "biochar_application", "bag_application"):
        os.symlink(f"{src}/{name}.parquet", tmp_path / f"{name}.parquet")
    with pytest.raises(MissingTableError, match="bag_production"):
        read_table_set(spark, str(tmp_path))


def test_retried_daily_run_queues_nothing_new_and_logs_once(spark, src, scratch):
    base = read_table(spark, src, QUEUE)
    first = {r["Sheet_Processed"]: tuple(r)[2:13] for r in jobs.daily_validation_run(spark, src, scratch, AS_OF, base, run_id="morning").collect()}
    queued = sinks.read_queue(spark, f"{scratch}/validation_queue", base).count()
    log_rows = spark.read.parquet(f"{scratch}/automation_log").count()
    second = {r["Sheet_Processed"]: tuple(r)[2:13] for r in jobs.daily_validation_run(spark, src, scratch, AS_OF, base, run_id="morning").collect()}
    assert first == second and len(first) == 4
    assert sinks.read_queue(spark, f"{scratch}/validation_queue", base).count() == queued
    assert spark.read.parquet(f"{scratch}/automation_log").count() == log_rows == 4
    cleaned = {n: sinks.read_current(spark, f"{scratch}/cleaned/{n}").count() for n in
               ("CLEANED_prod_batch", "CLEANED_bag_prod", "CLEANED_app_batch", "CLEANED_bag_app")}
    assert cleaned["CLEANED_bag_prod"] == first["bag_production"][1]


def test_later_runs_queue_what_is_new_and_a_rebuild_starts_afresh(spark, src, scratch, tmp_path):
    half = tmp_path / "half"
    half.mkdir()
    for name in ("biochar_production", "biochar_application", "bag_application"):
        os.symlink(f"{src}/{name}.parquet", half / f"{name}.parquet")
    spark.read.parquet(f"{src}/bag_production.parquet").where("sheet_row % 2 = 0").write.parquet(str(half / "bag_production.parquet"))
    queue = lambda: sinks.read_queue(spark, f"{scratch}/validation_queue")
    keys = lambda: {(r["Sheet"], r["anomaly_type"], r["Record_ID"]) for r in queue().collect()}

    jobs.daily_validation_run(spark, str(half), scratch, AS_OF)
    first = keys()
    jobs.daily_validation_run(spark, src, scratch, AS_OF)
    found = rules.all_findings(read_table_set(spark, src), RuleConfig(as_of=AS_OF))
    assert keys() == first | {(r["sheet"], r["anomaly_type"], r["record_id"]) for r in found.collect()}
    assert spark.read.parquet(f"{scratch}/automation_log").count() == 8

    jobs.full_rebuild_run(spark, src, scratch, AS_OF)
    rebuilt = queue().count()
    assert rebuilt == found.count()
    jobs.daily_validation_run(spark, src, scratch, AS_OF)
    assert queue().count() == rebuilt


def test_settings_of_a_site_change_the_findings(spark, src, scratch):
    strict = RuleConfig(as_of=AS_OF, max_gap_days=0)
    few, many = (sum(r["Records_Flagged"] for r in jobs.daily_validation_run(spark, src, f"{scratch}/{n}", AS_OF, config=c).collect()) for n, c in enumerate((None, strict)))
    assert many > few


def test_new_findings_respect_existing_keys(spark, src, scratch):
    t = read_table_set(spark, src)
    found = rules.all_findings(t, RuleConfig(as_of=AS_OF)).cache()
    queue = read_table(spark, src, QUEUE)
    new = reports.new_findings(found, queue)
    keys = {(r["Sheet"], r["anomaly_type"], r["Record_ID"]) for r in queue.collect()}
    got = new.collect()
    assert all((r["sheet"], r["anomaly_type"], r["record_id"]) not in keys for r in got)
    staged = sinks.append_to_queue(spark, f"{scratch}/q", fnd.format_findings(new, datetime(2025, 6, 30)), "run-1")
    assert staged.count() == len(got)
    again = reports.new_findings(found, sinks.read_queue(spark, f"{scratch}/q", queue))
    assert again.count() == 0


def test_full_rebuild_returns_one_row_per_finding(spark, src, scratch):
    t = read_table_set(spark, src)
    n = rules.all_findings(t, RuleConfig(as_of=AS_OF)).count()
    q = jobs.full_rebuild_run(spark, src, scratch, AS_OF)
    assert q.count() == n
    assert q.where("Reviewed_By IS NOT NULL OR Resolution IS NOT NULL").count() == 0
    assert sinks.read_current(spark, f"{scratch}/reports/yield_by_feedstock").count() > 0


def test_detect_only_keeps_every_row_and_logs_failures(spark, src, scratch, tmp_path):
    out = jobs.detect_only_run(spark, src, scratch, AS_OF)
    assert {r["status"] for r in out.collect()} == {"SUCCESS"}
    assert sinks.read_current(spark, f"{scratch}/cleaned/CLEANED_bag_prod").count() == \
        read_table(spark, src, "bag_production").count()
    broken = str(tmp_path / "nothing-here")
    with pytest.raises(MissingTableError):
        jobs.detect_only_run(spark, broken, scratch, AS_OF)
    log = spark.read.parquet(f"{scratch}/run_summary_log")
    failed = log.where("status = 'FAILED'").collect()
    assert len(failed) == 1 and "biochar_production" in failed[0]["error_message"]


def test_versioned_table_replaces_without_deleting(spark, scratch):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    old = sinks.write_version(first, scratch + "/t", "run-1")
    sinks.write_version(second, scratch + "/t", "run-2")
    assert sorted(r["x"] for r in sinks.read_current(spark, scratch + "/t").collect()) == [2, 3]
    assert [r["x"] for r in old.collect()] == [1]  # the earlier version is still there


def test_append_log_is_idempotent_per_run_id(spark, scratch):
    rows = spark.createDataFrame([(datetime(2025, 1, 1), "x")], "Run_Timestamp timestamp_ntz, Sheet_Processed string")
    assert sinks.append_log_rows(spark, scratch + "/log", rows, "r1", date(2025, 1, 1))
    assert not sinks.append_log_rows(spark, scratch + "/log", rows, "r1", date(2025, 1, 1))
    assert sinks.append_log_rows(spark, scratch + "/log", rows, "r2", date(2025, 1, 2))
    assert spark.read.parquet(scratch + "/log").count() == 2
