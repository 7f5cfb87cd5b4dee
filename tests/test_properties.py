"""Laws that hold for any input: coverage, repartitioning, empty input."""

from __future__ import annotations

import os
from datetime import date, datetime

import handmade

from recordsieve.operators import reports, routing, rules
from recordsieve.presets.biochar import RuleConfig, SOURCE_TABLES
from recordsieve.sources.tables import read_table_set

CFG = RuleConfig(as_of=date(2025, 6, 30))


def _src(root):
    return os.path.join(root, "sf0.001")


def _keys(df):
    return sorted((r["rule_id"], r["sheet"], r["field"], r["sheet_row"]) for r in df.collect())


def test_results_survive_repartitioning(spark, data_root):
    t = read_table_set(spark, _src(data_root))
    shuffled = {n: df.repartition(7, "sheet_row") for n, df in t.items()}
    assert _keys(rules.all_findings(t, CFG)) == _keys(rules.all_findings(shuffled, CFG))


def test_clean_plus_rejected_is_the_input(spark, data_root):
    t = read_table_set(spark, _src(data_root))
    found = rules.all_findings(t, CFG).cache()
    kept = {(r["sheet"], r["sheet_row"]) for r in routing.route_by_row(t, found).collect()}
    rejected = {(r["sheet"], r["sheet_row"]) for r in routing.rejected_rows(t, found).collect()}
    every = [(r["sheet"], r["sheet_row"]) for r in routing.source_rows(t).collect()]
    assert len(every) == len(set(every))
    assert kept.isdisjoint(rejected) and kept | rejected == set(every)


def test_empty_input_gives_empty_typed_findings_and_four_log_rows(spark):
    t = handmade.empty_tables(spark)
    found = rules.all_findings(t, CFG)
    assert found.count() == 0
    assert [f.name for f in found.schema.fields] == list(rules.FINDING_COLUMNS)
    log = reports.run_log_by_rule(t, found, datetime(2025, 1, 1)).collect()
    assert sorted(r["Sheet_Processed"] for r in log) == sorted(SOURCE_TABLES)
    assert all(r["Records_In"] == 0 and r["Records_Flagged"] == 0 for r in log)
    totals = reports.findings_totals(found).collect()
    assert [tuple(r) for r in totals] == [(0, 0, 0, 0)]


def test_fully_clean_input_has_no_findings(spark):
    t = handmade.tables(spark)
    found = rules.all_findings(t, RuleConfig(as_of=handmade.AS_OF))
    kept = routing.source_rows(t).join(routing.removed_row_keys(found), ["sheet", "sheet_row"], "left_anti")
    clean = {}
    for n in SOURCE_TABLES:
        rows = kept.where(f"sheet = '{n}'").select("sheet_row")
        clean[n] = t[n].join(rows, "sheet_row", "left_semi")
    # What survives can still carry report-only or repaired findings; drop
    # the batch-sum and comma cases and validate again.
    clean["bag_production"] = clean["bag_production"].where("weight NOT LIKE '%,%'")
    clean["biochar_production"] = clean["biochar_production"].where("activity_id <> 'P1'")
    again = rules.all_findings(clean, RuleConfig(as_of=handmade.AS_OF))
    assert again.where("rule_id NOT IN ('R7', 'R9')").count() == 0
