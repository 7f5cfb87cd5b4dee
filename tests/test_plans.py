"""Plan shape: rules stay JVM-side, scans read only needed columns, and no
window sorts base rows."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from recordsieve.operators import accountability, joins, lookups, repairs, rules
from recordsieve.plans import jobs
from recordsieve.presets.biochar import APPLIED_BAGS, BAGS, SOURCE_TABLES, RuleConfig
from recordsieve.sources.tables import read_table_set


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_use_no_python_and_no_window(spark, data_root):
    t = read_table_set(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(rules.all_findings(t, RuleConfig(as_of=date(2025, 6, 30))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    for fn in rules.RULES.values():
        p = _plan(fn(t, RuleConfig(as_of=date(2025, 6, 30))))
        assert "EvalPython" not in p and "Window" not in p


def test_key_counts_reads_only_the_key(spark, data_root):
    t = read_table_set(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(lookups.key_counts(t["bag_production"]))
    assert "ReadSchema: struct<bag_id:string>" in plan


def test_filters_reach_the_scan(spark, data_root):
    t = read_table_set(spark, os.path.join(data_root, "sf0.001"))
    df = t["biochar_application"].where("application_date > DATE'2025-06-30'").select("sheet_row")
    assert "PushedFilters: [IsNotNull(application_date), GreaterThan(application_date," in _plan(df)


def test_joins_split_a_frequent_bag_id(spark, data_root, scratch):
    cfg = RuleConfig(as_of=date(2025, 6, 30))
    t = {n: spark.read.parquet(f"{data_root}/sf0.01/{n}.parquet") for n in SOURCE_TABLES}
    for n in (BAGS, APPLIED_BAGS):
        # Half of all rows get one made-up id.
        hot = F.when(F.col("sheet_row") % 2 == 0, F.lit("placeholder")).otherwise(F.col("bag_id"))
        t[n] = jobs.materialize(t[n].withColumn("bag_id", hot).repartition(8), f"{scratch}/{n}")
    stats = jobs.materialize(rules.bag_key_stats(t[BAGS], t[APPLIED_BAGS]), f"{scratch}/stats")
    of_rule = {name: jobs.materialize(statistics(t), f"{scratch}/{name}") for name, statistics in rules.BAG_STATISTICS.items()}
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = {"all": rules.all_findings(t, cfg, stats), "measured": rules.measured_findings(t, cfg, of_rule["R8"])}
        found |= {name: rules.RULES[name](t, cfg, statistics) for name, statistics in of_rule.items()}
        for df in found.values():
            df.collect()
        assert {name: _plan(df).count("skew=true") for name, df in found.items()} == {"all": 2, "measured": 1, "R4": 1, "R8": 1, "R10": 1}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as between large tables: only what asks for it is broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("wanted", [0, 1, 20_000])
def test_likely_matches_lose_no_match(spark, wanted):
    rows = spark.range(200_000).withColumn("h", F.xxhash64("id"))
    keys = spark.range(wanted).select(F.xxhash64("id").alias("k"))
    kept = {r["id"] for r in joins.likely_matches(rows, "h", keys).collect()}
    assert set(range(wanted)) <= kept and len(kept) < wanted + 10_000
    assert joins.likely_matches(rows, "h", keys, "left_anti").count() == 200_000 - len(kept)


def test_ids_are_dropped_before_the_search_for_repairs_moves_them(spark, shuffled_joins):
    parents = spark.range(1000, 3000).select(F.concat(F.lit("bag-"), "id").alias("p"))
    found = repairs.propose_ids(spark.createDataFrame([("bag-12345",), ("BAG-1500 ",), ("bag-1600",), ("x",)], "c string"), "c", parents, "p")
    assert "LeftSemi" in _plan(found)
    assert {tuple(r) for r in found.collect()} == {("BAG-1500 ", "bag-1500", 0, 1), ("x", None, None, 1)} | {
        ("bag-12345", f"bag-{n}", 1, 1) for n in (2345, 1345, 1245, 1235, 1234)}


def test_rows_entered_once_are_dropped_before_changes_move_them(spark, shuffled_joins):
    rows = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), ("a", "y", 3), (None, "z", 4)], "bag_id string, note string, sheet_row bigint")
    found = accountability.reentry_changes(rows, BAGS, "bag_id")
    assert "LeftSemi" in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(BAGS, "a", 3, 1, "note", "x", "y")]


def test_bags_are_not_brought_together_by_owner(spark, shuffled_joins):
    """Bags without an application, or of one large batch, would fill one task."""
    chains = [("a", ["P"], ["A"], True, True), ("b", ["P"], [], True, False), ("c", ["Q"], ["A"], True, True), ("d", ["P"], ["B"], True, True),
              ("e", [], ["A"], False, True), ("f", ["P", "Q"], ["A"], True, True), ("g", ["P"], ["A", "B"], True, True), ("h", ["P"], [], True, True)]
    chains = spark.createDataFrame(chains, "bag_id string, batch_ids array<string>, application_ids array<string>, produced boolean, applied boolean")
    found = accountability.bag_custody(chains, *(spark.createDataFrame([(x,)], "activity_id string") for x in "PA"))
    plan = _plan(found)
    assert "hashpartitioning(_batch" not in plan and "hashpartitioning(_application" not in plan
    assert {r["bag_id"]: r["status"] for r in found.collect()} == {
        "a": "traced", "b": "in stock", "c": "broken", "d": "broken", "e": "never produced", "f": "broken", "g": "several applications", "h": "broken"}
