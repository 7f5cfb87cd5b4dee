"""Explanations, repairs, weights over time, drill-down totals and shifts
against plain Python, on the stored tables and on made-up odd rows."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from recordsieve.functions.values import number
from recordsieve.operators import analytics, explanations, repairs, reports, rules, weighings
from recordsieve.plans import catalog
from recordsieve.presets.biochar import APPLICATIONS, APPLIED_BAGS, BAGS, BATCHES, RUN_LOG, SPECS, RuleConfig
from recordsieve.sources.tables import read_table_set

BLANK = ("", "nan", "none", "nat")


def blank(text):
    return text is None or text.strip(" \t").lower() in BLANK


def table(spark, name, rows):
    """A source table with the given columns filled and the rest null."""
    names = SPECS[name].columns
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SPECS[name].schema)


@pytest.fixture(scope="module")
def stored_tables(spark, data_root):
    return read_table_set(spark, f"{data_root}/sf0.001")


def _explained(batches, bags):
    """All sets of up to three bags, tried one by one."""
    found = set()
    for row, batch, declared in batches:
        counted = {r: w for r, bag, made, w in bags if made == batch and not blank(bag) and not blank(made)}
        if blank(batch) or not counted or declared is None or abs(sum(counted.values()) - declared) <= Decimal("0.01"):
            continue
        others = {r: w for r, bag, made, w in bags if r not in counted and bag and bag.startswith(f"{batch}-")}
        total, before = sum(counted.values()), len(found)
        for change, rows, sign in (("leave out", counted, -1), ("add", others, 1)):
            for size in (1, 2, 3):
                for members in combinations(sorted(r for r, w in rows.items() if w), size):
                    gap = total + sign * sum(rows[r] for r in members) - declared
                    if abs(gap) <= Decimal("0.01") or change == "leave out" and size == len(counted):
                        found.add((row, batch, change, *members, *(None,) * (3 - size)))
        if len(found) == before:
            found.add((row, batch, None, None, None, None))
    return found


def _check_explanations(t):
    exact = lambda value: None if value is None else Decimal(repr(value)).quantize(Decimal("0.000001"))
    bags = [(r.sheet_row, r.bag_id, r.production_id, exact(r.w)) for r in t[BAGS].withColumn("w", number("weight")).collect() if r.w is not None]
    small = {b for b, n in Counter(made for _, _, made, _ in bags).items() if n < 60}
    batches = [(r.sheet_row, r.activity_id, exact(r.biochar_amount_kg)) for r in t[BATCHES].collect() if r.activity_id in small]
    found = explanations.explain_differences(t[BATCHES], t[BAGS], "0.01").collect()
    got = [(r.sheet_row, r.batch_id, r.change, r.bag_1, r.bag_2, r.bag_3) for r in found if r.batch_id in small]
    assert len(got) == len(set(got)) and set(got) == _explained(batches, bags)
    return found


def test_batch_explanations_are_all_there_are(spark, stored_tables):
    found = _check_explanations(stored_tables)
    findings = rules.rule_sum_reconciliation(stored_tables, RuleConfig(as_of=catalog.REVIEW_DATE)).collect()
    assert {r.sheet_row: r.difference for r in found} == {r.sheet_row: r.bag_total - r.declared for r in findings}


def test_explanations_of_odd_batches(spark):
    """Made-up batches: equal, zero, negative and misfiled bags, repeated rows."""
    rng = random.Random(1)
    bags, batches = [], []
    for i in range(25):
        for j in range(rng.randrange(1, 9)):
            weight = rng.choice(["5", "5", "7,5", "0", "-5", "12.5", "1e1", "x"])
            made = rng.choice([f"B{i}"] * 6 + [None, "B0", f"B{i}-1"])
            bags.append({"bag_id": rng.choice([f"B{i}-{j}", f"B{i}-1-{j}", "loose"]), "production_id": made, "weight": weight, "sheet_row": len(bags)})
        batches += [{"activity_id": f"B{i}", "biochar_amount_kg": float(rng.choice([5, 10, 12.5, 17.5, 20])), "sheet_row": 10 * i + k} for k in range(rng.choice([1, 2]))]
    _check_explanations({BATCHES: table(spark, BATCHES, batches), BAGS: table(spark, BAGS, bags)})


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if (last := row) else row
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def _proposed(children, parents):
    plain = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text.strip(" \t"))
    known = {p for p in parents if not blank(p)}
    found = set()
    for child, n in Counter(c for c in children if not blank(c)).items():
        if child not in known:
            near = {(p, _distance(plain(child), plain(p))) for p in known if abs(len(plain(child)) - len(plain(p))) < 2}
            least = min((d for _, d in near if d < 2), default=None)
            found |= {(child, p, d, n) for p, d in near if d == least} or {(child, None, None, n)}
    return found


def test_repairs_are_all_ids_within_one_edit(spark, stored_tables):
    words = [None, "", " nan ", "a", "A ", "ab", "ba", "abc", "ABC", "abd", "bc", "xabc", "\tabc", "É1", "é1", "12345", "12435", "1234", "1234 "]
    rng = random.Random(2)
    children, parents = (rng.choices(words, k=30) for _ in range(2))
    frames = [spark.createDataFrame([(w,) for w in words], f"{name} string") for name, words in (("c", children), ("p", parents))]
    got = [tuple(r) for r in repairs.propose_ids(frames[0], "c", frames[1], "p").collect()]
    assert len(got) == len(set(got)) and set(got) == _proposed(children, parents)
    found = repairs.repair_links(stored_tables).collect()
    batches, made = ([r[0] for r in stored_tables[n].select(c).collect()] for n, c in ((BATCHES, "activity_id"), (BAGS, "production_id")))
    assert {tuple(r)[1:] for r in found if r.link == f"{BAGS}.production_id"} == _proposed(made, batches)
    assert {r.link for r in found} <= {f"{a}.{child}" for a, child, _, _ in repairs.LINKS}


def test_weights_known_at_a_time(spark, stored_tables):
    rng, start = random.Random(3), datetime(2024, 3, 1, 23)
    moment = lambda: rng.choice([None, *(start + timedelta(hours=rng.randrange(60)) for _ in range(9))])
    made_up = {
        BAGS: [{"bag_id": rng.choice(["a", "b", None, "nan"]), "weight": rng.choice(["10", "10,2", "12", "0", "-3", "x", None]), "Timestamp": moment(), "sheet_row": i} for i in range(80)],
        APPLIED_BAGS: [{"bag_id": rng.choice(["a", "b", "c", None]), "bag_weight": rng.choice([10.0, 10.4, 12.0, None, math.nan]), "Timestamp": moment(), "sheet_row": i} for i in range(200)],
    }
    for t in ({name: table(spark, name, rows) for name, rows in made_up.items()}, stored_tables):
        weighed = defaultdict(list)
        for r in t[BAGS].withColumn("w", number("weight")).collect():
            if not blank(r.bag_id) and r.w is not None:
                weighed[r.bag_id].append((r.sheet_row, r.Timestamp, r.w))
        expected = {}
        for r in t[APPLIED_BAGS].collect():
            every = weighed.get(r.bag_id, [])
            known = max(((at, row, w) for row, at, w in every if at and r.Timestamp and at <= r.Timestamp), default=(None, None, None))
            final = max(every, default=(None, None, None))[2]
            off = lambda w: w != 0 and abs(r.bag_weight - w) / w > 0.05
            verdict = ("not comparable" if r.bag_weight is None or math.isnan(r.bag_weight) or final is None else "not known yet" if known[2] is None
                       else "differed then" if off(known[2]) else "differs since" if off(final) else "agrees")
            expected[r.sheet_row] = (r.bag_id, known[2], known[0], final, verdict)
        found = weighings.compare_weights(t[APPLIED_BAGS], t[BAGS], 0.05).collect()
        assert len(found) == len(expected) and {r.sheet_row: tuple(r)[1:] for r in found} == expected
        assert len({r.verdict for r in found}) >= 3


def test_drilldown_levels_add_up(spark, stored_tables):
    rows = analytics.drilldown_totals(stored_tables[BATCHES]).collect()
    whole = next(r for r in rows if r.level == "all")
    assert whole.batches == stored_tables[BATCHES].count() and len({r.level for r in rows}) == 8
    keys = [(r.level, r.feedstock_type, r.username, r.month) for r in rows]
    assert len(keys) == len(set(keys))
    for level in {r.level for r in rows}:
        part = [r for r in rows if r.level == level]
        assert sum(r.batches for r in part) == whole.batches and math.isclose(sum(r.output_kg for r in part), whole.output_kg)
    accounts = {r[0]: r[1] for r in stored_tables[BATCHES].groupBy("username").count().collect()}
    assert {r.username: r.batches for r in rows if r.level == "username"} == accounts and None in accounts
    empty = analytics.drilldown_totals(stored_tables[BATCHES].limit(0)).collect()
    assert [tuple(r) for r in empty] == [("all", None, None, None, 0, 0.0, 0.0, None)]


def test_shifts_are_found_where_they_are_and_not_in_steady_series(spark):
    rng = random.Random(5)
    rows = []
    for day in range(60):
        at = datetime(2024, 1, 1, 7) + timedelta(days=day)
        rows.append({"Run_Timestamp": at, "Sheet_Processed": "s", "Records_In": 1000 if day != 3 else 0, "Errors_Negative": rng.randrange(8, 13) + 30 * (day >= 40), "Errors_Orphan_Bag": rng.randrange(8, 13), "Errors_Future_Date": 5})
    rows = [{n: r.get(n, 0 if n.startswith("Errors") else None) for n in SPECS[RUN_LOG].columns} for r in [*rows, rows[7]]]
    found = {r.error_column: r for r in reports.error_rate_shifts(table(spark, RUN_LOG, rows)).collect()}
    assert len(found) == 8 and {k for k, r in found.items() if r.shifted} == {"Errors_Negative"}
    x = [r["Errors_Negative"] / 1000 for r in rows[:60] if r["Records_In"]]
    mean, sums = statistics.fmean(x), []
    for value in x[:-1]:
        sums.append((sums[-1] if sums else 0) + value - mean)
    k = max(range(len(sums)), key=lambda i: abs(sums[i]))
    row = found["Errors_Negative"]
    assert math.isclose(row.strength, abs(sums[k]) / statistics.stdev(x) / math.sqrt(59), rel_tol=1e-9) and row.n == 59
    assert row.last_before == datetime(2024, 2, 9, 7)
    assert math.isclose(row.rate_before, statistics.fmean(x[: k + 1])) and math.isclose(row.rate_after, statistics.fmean(x[k + 1 :]))
    assert found["Errors_Future_Date"].strength is None and found["Errors_Orphan_Bag"].strength < 1.358
