"""Review decisions, claims, scores, bag chains, re-entries, live scans and text
files, on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import compare
import handmade
import pytest

from recordsieve.operators import accountability, queue as reviews, rules
from recordsieve.operators.reference_sql import SCAN_VERDICTS
from recordsieve.plans import catalog, jobs
from recordsieve.presets.biochar import SPECS, RuleConfig
from recordsieve.sources import sinks, text
from recordsieve.streaming.scans import live_scan_check, read_verdicts

CFG = RuleConfig(as_of=handmade.AS_OF)


@pytest.fixture(scope="module")
def t(spark):
    return handmade.tables(spark)


def _queue(spark, *rows):
    """Queue rows of (sheet, anomaly type, record id, resolution)."""
    names = SPECS["validation_queue"].columns
    made = [dict(Sheet=s, anomaly_type=a, Record_ID=r, Resolution=x, detected_at=datetime(2024, 12, i + 1)) for i, (s, a, r, x) in enumerate(rows)]
    return spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], SPECS["validation_queue"].schema)


def test_only_rows_with_all_findings_approved_come_back(spark, t, scratch):
    queue = _queue(spark, ("bag_production", "TYPE 4", "b5", "rejected"), ("bag_production", "TYPE 4", "b5", " Approved "),
                   ("biochar_production", "TYPE 2", "P3", "approved"), ("bag_production", "TYPE 3", "b4", "corrected"))
    out = {(r["sheet"], r["sheet_row"]): r for r in jobs.apply_review_decisions(spark, t, queue, scratch, CFG).collect()}
    assert {k for k, r in out.items() if r["released"]} == {("bag_production", 5), ("bag_production", 6)}
    assert (out[("biochar_production", 3)]["findings"], out[("biochar_production", 3)]["approved"]) == (2, 1)
    bags = {r["sheet_row"]: r for r in sinks.read_current(spark, f"{scratch}/cleaned/CLEANED_bag_prod").collect()}
    assert set(bags) == {1, 2, 5, 6, 7}
    assert bags[6]["weight"] == 12.0 and "approved" in bags[6]["_cleaning_note"]


def test_queue_status(spark, t):
    queue = _queue(spark, ("bag_production", "TYPE 4", "b5", None), ("bag_production", "TYPE 2", "b3", "rejected"),
                   ("bag_production", "TYPE 2", "b1", " "), ("bag_production", "TYPE 2", "b2", "corrected"))
    out = {r["Record_ID"]: (r["open_items"], r["findings_now"], r["status"]) for r in reviews.queue_recheck(queue, rules.all_findings(t, CFG)).collect()}
    assert out == {"b5": (1, 2, "open"), "b3": (0, 1, "recurring"), "b1": (1, 0, "closable"), "b2": (0, 0, "closed")}


def test_claims_use_the_latest_row_of_each_batch(spark):
    names = SPECS["biochar_production"].columns
    rows = [dict(activity_id="240105-A", co2e_persistent=9.0, carbon_content_pct=50.0, sheet_row=1),
            dict(activity_id="240105-A", co2e_persistent=10.0, carbon_content_pct=50.0, sheet_row=2),
            dict(activity_id="240120-B", co2e_persistent=4.0, carbon_content_pct=float("nan"), sheet_row=3),
            dict(activity_id="240121-C", co2e_persistent=-4.0, carbon_content_pct=50.0, sheet_row=4),
            dict(activity_id=" ", co2e_persistent=99.0, carbon_content_pct=50.0, sheet_row=5)]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SPECS["biochar_production"].schema)
    assert [tuple(r) for r in accountability.co2e_claims(df, CFG).collect()] == [(date(2024, 1, 1), 3, 10.0, 4.0, 4.0, 1)]


def test_scores_of_months_cover_all_rows(t):
    out = accountability.quality_scores(t, rules.all_findings(t, CFG)).collect()
    months = [r for r in out if r["level"] == "month"]
    assert sum(r["rows"] for r in months) == sum(df.count() for df in t.values())
    assert {r["name"]: (r["rows"], r["clean_rows"]) for r in out if r["level"] == "batch"} == {"P1": (3, 3), "P2": (6, 1), "P3": (1, 0)}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_previous_rows_do_not_depend_on_blocks(spark, block):
    keys = ["a", "b", "a", None, "a", "b", " ", "a", " ", "c"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, sheet_row bigint")
    found = {r["sheet_row"]: r["previous"] for r in accountability.previous_rows(df, "k", block=block).collect()}
    assert found == {2: 0, 4: 2, 5: 1, 7: 4}


def test_changes_compare_numbers_by_value(spark):
    df = spark.createDataFrame([("a", 0.0, "x", 1), ("a", -0.0, "x ", 2), ("a", float("nan"), None, 3), ("a", float("nan"), None, 4)],
                               "bag_id string, spc double, note string, sheet_row bigint")
    out = accountability.reentry_changes(df, "bag_production", "bag_id").collect()
    assert sorted((r["sheet_row"], r["column_name"], r["old_value"], r["new_value"]) for r in out) == [
        (2, "note", "x", "x "), (3, "note", "x ", None), (3, "spc", "-0.0", "NaN")]


def test_scans_are_judged_once_over_stops_and_splits(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    scans = spark.read.parquet(f"{source}/bag_application.parquet")
    bags = spark.read.parquet(f"{source}/bag_production.parquet")
    edge = scans.approxQuantile("sheet_row", [0.5], 0.01)[0]
    scans.where(scans.sheet_row <= edge).write.parquet(f"{scratch}/in")
    first = live_scan_check(spark, f"{scratch}/in", bags, f"{scratch}/store").count()
    assert first == scans.where(scans.sheet_row <= edge).count()
    assert live_scan_check(spark, f"{scratch}/in", bags, f"{scratch}/store").count() == first
    scans.where(scans.sheet_row > edge).write.mode("append").parquet(f"{scratch}/in")
    live_scan_check(spark, f"{scratch}/in", bags, f"{scratch}/store")
    cols, got = compare.spark_rows(read_verdicts(spark, f"{scratch}/store"))
    assert got == compare.duck_rows(compare.duck(source), SCAN_VERDICTS, cols)


def test_text_files_keep_every_character(spark, scratch):
    odd = ['say "hi", twice', "two\nlines", "old\r\nbreak", "\r", " outer ", "back\\slash", '\\"', "#no comment", "ก ข 🙂", "\t", '"', "", None, "a,b;c"]
    names = SPECS["biochar_production"].columns
    rows = [dict(notes=x, username="u", co2e_100=float("nan") if i else 1.5, Timestamp=datetime(2024, 1, 2, 3, 4, 5), number_of_bags=i, sheet_row=i) for i, x in enumerate(odd)]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SPECS["biochar_production"].schema)
    back = text.export_text(df.drop("temp_1"), "biochar_production", f"{scratch}/t")
    assert back.columns == [n for n in names if n != "sheet_row"]
    assert {r["number_of_bags"]: r["notes"] or None for r in back.collect()} == {i: x or None for i, x in enumerate(odd)}
    cells = {r["column_name"]: (r["position"], r["rows"], r["filled"], r["distinct_values"]) for r in text.filled_cells(back, "t").collect()}
    assert cells["Timestamp"] == (1, 14, 14, 1) and cells["co2e_100"][1:] == (14, 1, 1) and cells["notes"][2:] == (12, 12) and cells["temp_1"][2:] == (0, 0)
    assert back.first()["Timestamp"] == "2024-01-02 03:04:05"


def test_default_settings_remove_what_routing_removes(spark, data_root):
    source = f"{data_root}/sf0.001"
    found = catalog.validate_with_settings(spark, source, RuleConfig(as_of=catalog.REVIEW_DATE))
    assert found.count() == catalog.union_findings(spark, source).count()
    removed = {(r["sheet"], r["sheet_row"]) for r in found.where("removes_row").collect()}
    assert removed == {(r["sheet"], r["sheet_row"]) for r in catalog.rejected_rows(spark, source).collect()}
