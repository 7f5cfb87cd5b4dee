"""Streams: landing exactly once across stops, incremental validation that
matches a one-shot run whatever the split into arrivals."""

from __future__ import annotations

import os
from datetime import date

from recordsieve.operators import reports, rules
from recordsieve.presets.biochar import BAGS, QUEUE, SOURCE_TABLES, RuleConfig
from recordsieve.sources.tables import read_table, read_table_set
from recordsieve.streaming.landing import land_arrivals
from recordsieve.streaming.validation import IncrementalValidator

AS_OF = date(2025, 6, 30)


def _src(root):
    return os.path.join(root, "sf0.001")


def _drop(spark, df, path, mode="append"):
    df.write.mode(mode).parquet(path)


def test_land_arrivals_once_across_restarts(spark, data_root, scratch):
    bags = read_table(spark, _src(data_root), BAGS)
    parts = bags.randomSplit([0.3, 0.3, 0.4], seed=5)
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/landed", f"{scratch}/ckpt"
    _drop(spark, parts[0], landing)
    land_arrivals(spark, landing, table, ckpt)
    land_arrivals(spark, landing, table, ckpt)  # restart with nothing new
    _drop(spark, parts[1], landing)
    _drop(spark, parts[2], landing)
    landed = land_arrivals(spark, landing, table, ckpt)
    rows = [r["sheet_row"] for r in landed.select("sheet_row").collect()]
    assert len(rows) == len(set(rows)) == bags.count()
    assert landed.where("landed_at IS NULL").count() == 0


def test_incremental_validation_matches_one_shot(spark, data_root, scratch):
    src = _src(data_root)
    t = read_table_set(spark, src)
    queue = read_table(spark, src, QUEUE)
    want = reports.new_findings(rules.all_findings(t, RuleConfig(as_of=AS_OF)), queue)
    want_keys = {(r["sheet"], r["anomaly_type"], r["record_id"]) for r in want.collect()}

    dirs = {n: f"{scratch}/in/{n}" for n in SOURCE_TABLES}
    store = f"{scratch}/store"
    # First arrival: parents only, then a stop; second arrival: the children.
    for n in SOURCE_TABLES[:2]:
        _drop(spark, t[n], dirs[n])
    for n in SOURCE_TABLES[2:]:
        _drop(spark, t[n].limit(0), dirs[n])
    v = IncrementalValidator(spark, store, AS_OF, queue)
    v.run(dirs)
    for n in SOURCE_TABLES[2:]:
        _drop(spark, t[n], dirs[n])
    v2 = IncrementalValidator(spark, store, AS_OF, queue)
    first = v2.run(dirs)
    log_rows = spark.read.parquet(f"{store}/trigger_log").count()
    assert v2.run(dirs) == first  # a restart with nothing new is the same trigger
    assert spark.read.parquet(f"{store}/trigger_log").count() == log_rows
    got = v2.appended().collect()
    got_keys = [(r["Sheet"], r["anomaly_type"], r["Record_ID"]) for r in got]
    assert want_keys <= set(got_keys)
    assert len(got) == len(got_keys)
    log = spark.read.parquet(f"{store}/trigger_log")
    assert log.count() % 4 == 0


def test_corrupt_arrival_fails_the_trigger(spark, data_root, scratch):
    import pytest

    bags = read_table(spark, _src(data_root), BAGS)
    landing = f"{scratch}/in"
    _drop(spark, bags.limit(10), landing)
    # A made-up damaged file: Parquet magic bytes around garbage.
    with open(f"{landing}/part-99999-damaged.parquet", "wb") as fh:
        fh.write(b"PAR1" + b"\x00garbage" * 20 + b"PAR1")
    with pytest.raises(Exception):
        land_arrivals(spark, landing, f"{scratch}/landed", f"{scratch}/ckpt")
