"""Validation by changes against validation of everything."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from recordsieve.operators import reports, rules
from recordsieve.presets.biochar import BAGS, QUEUE, SOURCE_TABLES, RuleConfig
from recordsieve.sources import segments
from recordsieve.sources.tables import read_table, read_table_set
from recordsieve.streaming.changes import ChangeValidator

CONFIG = RuleConfig(as_of=date(2025, 6, 30))


def _keys(rows, *names):
    return Counter(tuple(r[n] for n in names) for r in rows)


def test_any_split_queues_what_validating_everything_each_time_would(spark, data_root, scratch, monkeypatch):
    source = f"{data_root}/sf0.001"
    tables, queue = read_table_set(spark, source), read_table(spark, source, QUEUE)
    validator = ChangeValidator(spark, scratch, CONFIG, queue, date_chars=4)
    known = {(r["Sheet"], r["anomaly_type"], r["Record_ID"]) for r in queue.collect()}
    arrived = lambda name, i: tables[name].where(F.pmod(F.xxhash64("sheet_row"), F.lit(10)).isin(*((0, 1, 2, 3, 4, 5, 6), (7, 8), (9,))[i]))
    for i in range(3):
        rows = {name: arrived(name, i) for name in SOURCE_TABLES}
        if i == 1:  # a stop after the rows are filed
            with monkeypatch.context() as patch:
                patch.setattr(reports, "new_findings", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    validator.validate(rows, "1")
        found = validator.validate(rows, str(i)).collect()
        so_far = {name: segments.read(spark, f"{scratch}/{name}", tables[name].schema) for name in SOURCE_TABLES}
        everything = rules.all_findings(so_far, CONFIG).collect()
        wanted = [r for r in everything if (r["sheet"], r["anomaly_type"], r["record_id"]) not in known]
        assert _keys(found, "Sheet", "anomaly_type", "Record_ID", "description") == _keys(wanted, "sheet", "anomaly_type", "record_id", "description")
        known |= {(r["Sheet"], r["anomaly_type"], r["Record_ID"]) for r in found}
    assert so_far[BAGS].count() == tables[BAGS].count()


def test_parts_without_touched_keys_are_not_read(spark, data_root, scratch):
    tables = read_table_set(spark, f"{data_root}/sf0.001")
    validator = ChangeValidator(spark, scratch, CONFIG, date_chars=4)
    none = {name: tables[name].limit(0) for name in SOURCE_TABLES}
    validator.validate(tables, "all")
    ids = spark.createDataFrame([("230105-Y0001-M0001-1", "2301")], "bag_id string, _part string")
    assert validator._stored(BAGS).select("_part").distinct().count() > 20
    plan = validator._rows(BAGS, "bag_id", ids)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_part#\d+ = 2301", plan)
    assert validator.validate(none, "nothing").count() == 0
