"""Runs that stop halfway and are started again."""

from __future__ import annotations

from datetime import date

import pytest

from recordsieve.plans import jobs
from recordsieve.sources import segments, sinks
from recordsieve.sources.files import write_table
from recordsieve.sources.tables import read_table
from recordsieve.streaming.scans import live_scan_check

AS_OF = date(2025, 6, 30)


def _fail_once(monkeypatch, module, name, when=lambda *a, **b: True):
    """Let the first matching call of a function fail."""
    call, failed = getattr(module, name), []

    def broken(*args, **settings):
        if not failed and when(*args, **settings):
            failed.append(True)
            raise OSError("storage went away")
        return call(*args, **settings)

    monkeypatch.setattr(module, name, broken)


def test_retry_sends_the_alert_that_the_first_attempt_owed(spark, data_root, scratch, monkeypatch):
    source = f"{data_root}/sf0.001"
    run = lambda: jobs.daily_validation_run(spark, source, scratch, AS_OF, run_id="morning")
    digest = lambda: spark.read.parquet(segments.paths(spark, f"{scratch}/alerts/digest")["morning"]).collect()
    _fail_once(monkeypatch, sinks, "append_log_rows")
    with pytest.raises(OSError):
        run()
    queued = sinks.read_queue(spark, f"{scratch}/validation_queue").count()
    assert queued and not segments.paths(spark, f"{scratch}/alerts/digest")
    assert run().count() == 4
    first = digest()
    assert {r["new_findings"] for r in first} == {queued} and sinks.read_queue(spark, f"{scratch}/validation_queue").count() == queued
    run()
    assert digest() == first and len(segments.paths(spark, f"{scratch}/alerts/digest")) == 1


def test_half_written_segments_do_not_count(spark, scratch, monkeypatch):
    rows = spark.range(100).repartition(4)
    _fail_once(monkeypatch, segments, "write_table", lambda df, path, *a, **b: path.endswith("manifest"))
    with pytest.raises(OSError):
        segments.append(rows, scratch, "a")
    assert segments.read(spark, scratch, "id bigint").count() == 0
    assert segments.append(rows, scratch, "a") and not segments.append(rows, scratch, "a")
    assert segments.append(spark.range(5), scratch, "b")
    assert segments.read(spark, scratch, "id bigint").count() == 105
    assert segments.read(spark, scratch, "id bigint", "b").count() == 5
    assert segments.read(spark, scratch, "id bigint", "c").count() == 0


def test_every_scan_gets_one_verdict_after_a_stop_within_an_append(spark, data_root, scratch, monkeypatch):
    source = f"{data_root}/sf0.001"
    scans, bags = (read_table(spark, source, name) for name in ("bag_application", "bag_production"))
    write_table(scans, f"{scratch}/in")
    _fail_once(monkeypatch, segments, "write_table", lambda df, path, *a, **b: path.endswith("manifest"))
    with pytest.raises(Exception):
        live_scan_check(spark, f"{scratch}/in", bags, f"{scratch}/store")
    rows = [r["sheet_row"] for r in live_scan_check(spark, f"{scratch}/in", bags, f"{scratch}/store").collect()]
    assert len(rows) == len(set(rows)) == scans.count()
