"""Exact distributed quantiles, approximate quartiles and the t-test tail."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from recordsieve.operators.analytics import size_yield_correlation
from recordsieve.operators.lookups import child_sums

from recordsieve.functions.stats import t_two_sided_p
from recordsieve.operators import quantiles
from recordsieve.operators.profile import approx_profile_numeric


def _data(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 1000), ("d", 5000)):
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.gauss(20, 5), 17.0, 17.0, 3.5]))))
    rows += [("e", 4.25)] * 300  # one value repeated
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_quantiles_match_numpy(spark, parts):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75)).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert got[g][col] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_with_infinities_and_left_out_rows(spark):
    inf = math.inf
    rows = [("a", v) for v in (1.0, 2.0, inf, inf, inf)] + [("b", -inf), ("b", 0.0), ("b", 5.0), ("b", inf), ("b", inf)]
    rows += [("a", None), ("a", math.nan), (None, 3.0), ("c", None)]
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()
    assert sorted(tuple(r) for r in got) == [("a", 5, 2.0, inf, inf), ("b", 5, 0.0, 5.0, inf)]


def test_exact_quantiles_of_an_empty_table(spark):
    assert quantiles.exact_quantiles(spark.createDataFrame([], "g string, v double"), "g", "v").collect() == []


def test_approx_quartiles_within_one_percent_rank(spark):
    rnd = random.Random(3)
    rows = [(None, f"{rnd.uniform(5, 30):.2f}".replace(".", ",") if i % 7 == 0 else f"{rnd.uniform(5, 30):.2f}",
             "Sawdust" if i % 3 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "Timestamp timestamp_ntz, weight string, feedstock_type string")
    out = {r["feedstock_type"]: r for r in approx_profile_numeric(df).collect()}
    for feed in ("Sawdust", None):
        vals = sorted(float(w.replace(",", ".")) for _, w, f in rows if f == feed)
        n = len(vals)
        assert out[feed]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = out[feed][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("t,dof,p", [
    (0.0, 10, 1.0), (2.228138851986, 10, 0.05), (1.959963984540, 1e7, 0.05), (12.706204736, 1, 0.05),
    (-2.228138851986, 10, 0.05), (3.169272672617, 10, 0.01), (1.0, 1, 0.5), (1.0, 2, 0.42264973081), (1.0, 1e12, 0.317310507863),
])
def test_t_tail(t, dof, p):
    assert t_two_sided_p(t, dof) == pytest.approx(p, rel=1e-6)


def test_t_tail_nulls():
    assert t_two_sided_p(None, 5) is None
    assert t_two_sided_p(1.0, 0) is None
    assert t_two_sided_p(math.inf, 5) == 0.0


def test_points_on_a_line_have_no_t_value(spark):
    rows = [(i, 0.1 * i, 1.0) for i in range(1, 50)]
    line = spark.createDataFrame([(n, y, f) for n, y, f in rows], "number_of_bags long, biochar_amount_kg double, feedstock_amount double")
    row = size_yield_correlation(line).first()
    assert abs(row["r"]) <= 1.0 and (row["t"] is None or not math.isnan(row["t"]))


def test_very_large_weights_count_in_sums(spark):
    bags = spark.createDataFrame([("b1", "p", "10"), ("b2", "p", "1e25"), ("b3", "q", "1,5")], "bag_id string, production_id string, weight string")
    assert {r["production_id"]: (r["bags"], r["total_weight"]) for r in child_sums(bags).collect()} == {"p": (2, 1e25), "q": (1, 1.5)}
