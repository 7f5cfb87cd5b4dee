"""The hand-worked table set: every rule's findings and the routing options."""

from __future__ import annotations

from collections import Counter

import handmade
import pytest

from recordsieve.operators import findings as fnd, reports, routing, rules
from recordsieve.presets.biochar import AUTO_FIXED, FLAGGED, KEEP_FIRST, RuleConfig


@pytest.fixture(scope="module")
def t(spark):
    return handmade.tables(spark)


@pytest.fixture(scope="module")
def found(t):
    return rules.all_findings(t, RuleConfig(as_of=handmade.AS_OF)).cache()


@pytest.fixture(scope="module")
def lenient(t):
    """Findings that let the first row of a repeated bag stay."""
    return rules.all_findings(t, RuleConfig(as_of=handmade.AS_OF, duplicates=KEEP_FIRST)).cache()


def test_sixteen_findings_by_rule(found):
    per_rule = Counter(r["rule_id"] for r in found.collect())
    assert per_rule == Counter({"R1": 1, "R2": 2, "R3": 2, "R4": 2, "R5a": 1, "R5b": 1, "R5c": 1, "R6": 1,
                                "R7": 1, "R8": 1, "R9": 1, "R10": 2})


def test_each_rule_alone_matches_the_combined_plan(t, found):
    cfg = RuleConfig(as_of=handmade.AS_OF)
    combined = {(r["rule_id"], r["sheet"], r["field"], r["sheet_row"]) for r in found.collect()}
    alone = set()
    for rid, fn in rules.RULES.items():
        alone |= {(r["rule_id"], r["sheet"], r["field"], r["sheet_row"]) for r in fn(t, cfg).collect()}
    assert alone == combined


def test_messages_hold_the_measured_values(t, found):
    by = {(r["rule_id"], r["sheet_row"]): r for r in found.collect()}
    assert "-5.00" in by[("R2", 3)]["description"] or "-1.00" in by[("R2", 3)]["description"]
    assert all(x in by[("R8", 4)]["description"] for x in ("22.00", "20.00", "2.00"))
    assert all(x in by[("R9", 2)]["description"] for x in ("50.00", "17.00", "-33.00"))
    assert by[("R9", 2)]["original_value"] == "bags_sum=17.00"
    measured = {(r["rule_id"], r["field"], r["sheet_row"]): r for r in rules.measured_findings(t, RuleConfig(as_of=handmade.AS_OF)).collect()}
    assert len(measured) == 4
    assert measured[("R8", "bag_weight", 4)]["difference"] == 2.0
    assert measured[("R2", "spc", 3)]["measured"] == -1.0 and measured[("R2", "spc", 3)]["expected"] is None
    assert measured[("R9", "biochar_amount_kg vs sum(bag weights)", 2)]["username"] == "operator.2@x"


def test_finding_details(found):
    by = {(r["rule_id"], r["sheet_row"], r["field"]): r for r in found.collect()}
    r1 = by[("R1", 1, "weight")]
    assert r1["action"] == AUTO_FIXED and r1["suggested_value"] == 18.5 and r1["original_value"] == "18,5"
    assert by[("R2", 3, "weight")]["sheet"] == "bag_production"
    assert by[("R2", 3, "spc")]["sheet"] == "biochar_production"
    assert by[("R9", 2, "biochar_amount_kg vs sum(bag weights)")]["record_id"] == "P2"
    assert ("R8", 3, "bag_weight") not in by  # exactly 5 % passes
    assert ("R8", 7, "bag_weight") not in by  # negative produced weight
    assert ("R8", 8, "bag_weight") not in by  # zero produced weight
    assert ("R5c", 1, "application_date") not in by  # exactly 30 days
    assert {k[1] for k in by if k[0] == "R10"} == {1, 2}
    assert all(r["action"] == FLAGGED for k, r in by.items() if k[0] != "R1")


def _kept(rows):
    out = {}
    for r in rows:
        out.setdefault(r["sheet"], set()).add(r["sheet_row"])
    return {k: sorted(v) for k, v in out.items()}


def test_route_by_row_default(t, found):
    kept = _kept(routing.route_by_row(t, found).collect())
    assert kept == {"biochar_production": [1], "bag_production": [1, 2, 7], "biochar_application": [1],
                    "bag_application": [3, 5, 7, 8]}


def test_route_by_row_keep_first(t, lenient):
    kept = _kept(routing.route_by_row(t, lenient).collect())
    assert kept["bag_production"] == [1, 2, 5, 7]


def test_route_by_record(t, found):
    kept = _kept(routing.route_by_record(t, found).collect())
    assert kept == {"biochar_production": [1], "bag_production": [1, 2, 7], "biochar_application": [1],
                    "bag_application": [5, 7, 8]}


def test_kept_and_rejected_cover_every_row_once(t, found):
    kept = {(r["sheet"], r["sheet_row"]) for r in routing.route_by_row(t, found).collect()}
    rejected = {(r["sheet"], r["sheet_row"]) for r in routing.rejected_rows(t, found).collect()}
    every = {(r["sheet"], r["sheet_row"]) for r in routing.source_rows(t).collect()}
    assert kept.isdisjoint(rejected) and kept | rejected == every


def test_rejected_rule_lists_in_rule_order(t, found):
    rej = {(r["sheet"], r["sheet_row"]): r["rule_ids"] for r in routing.rejected_rows(t, found).collect()}
    assert rej[("biochar_production", 3)] == ["R2", "R5a"]
    assert rej[("bag_application", 1)] == ["R10"]


def test_repeated_batch_cleaned_bag_weight_is_repaired(t, found):
    bags = routing.kept_table(t["bag_production"], "bag_production", found).collect()
    assert {r["sheet_row"]: r["weight"] for r in bags}[1] == 18.5


def test_queue_record_and_second_append_adds_nothing(t, found, spark):
    from datetime import datetime

    q = fnd.format_findings(found, datetime(2025, 1, 1, 7, 0))
    assert q.count() == 16
    again = reports.new_findings(found, q)
    assert again.count() == 0
    assert reports.new_findings(found, spark.createDataFrame([], q.schema)).count() == 16


def test_run_logs(t, found):
    from datetime import datetime

    rows = {r["Sheet_Processed"]: r for r in reports.run_log_by_rule(t, found, datetime(2025, 1, 1)).collect()}
    assert rows["bag_production"]["Records_In"] == 7
    assert rows["bag_production"]["Records_Clean"] == 3
    assert rows["bag_production"]["Errors_Comma_Decimal"] == 1
    assert rows["bag_production"]["Records_Flagged"] == 5  # R2, R3, R4 x2, R9 (filed here); R1 was repaired
    summary = {r["sheet_processed"]: r for r in reports.run_log_summary(t, found, datetime(2025, 1, 1)).collect()}
    assert summary["biochar_application"]["anomaly_types_found"] == "TYPE 5, TYPE 6"
    assert summary["bag_application"]["anomaly_types_found"] == "TYPE 7, TYPE 8, TYPE 10"


def test_cleaned_bags_keep_first_copy(t, found, lenient):
    drop_all = {r["sheet_row"] for r in routing.kept_table(t["bag_production"], "bag_production", found).collect()}
    keep_first = {r["sheet_row"] for r in
                  routing.kept_table(t["bag_production"], "bag_production", lenient).collect()}
    assert drop_all == {1, 2, 7}
    assert keep_first == {1, 2, 5, 7}
    rejected = {r["sheet_row"]: r["rule_ids"] for r in routing.rejected_rows(t, lenient).collect()
                if r["sheet"] == "bag_production"}
    assert rejected[6] == ["R4"] and 5 not in rejected
