"""Catalog queries without reference SQL: their laws, checked directly."""

from __future__ import annotations

import os

from recordsieve.plans import catalog
from recordsieve.presets.biochar import RUN_LOG
from recordsieve.sources.tables import read_table


def _src(root):
    return os.path.join(root, "sf0.001")


def test_row_ids_follow_sheet_order_and_are_stable(spark, data_root):
    a = catalog.attach_row_ids(spark, _src(data_root))
    b = catalog.attach_row_ids(spark, _src(data_root)).repartition(5)
    rows_a = {(r["sheet"], r["sheet_row"]): r["row_id"] for r in a.collect()}
    rows_b = {(r["sheet"], r["sheet_row"]): r["row_id"] for r in b.collect()}
    assert rows_a == rows_b
    for sheet in {k[0] for k in rows_a}:
        pairs = sorted((k[1], v) for k, v in rows_a.items() if k[0] == sheet)
        ids = [v for _, v in pairs]
        assert None not in ids and len(set(ids)) == len(ids) and ids == sorted(ids)


def test_append_run_log_adds_four_rows_to_the_whole_log(spark, data_root):
    before = read_table(spark, _src(data_root), RUN_LOG).count()
    after = catalog.append_run_log(spark, _src(data_root))
    assert after.count() == before + 4
    assert after.columns == list(read_table(spark, _src(data_root), RUN_LOG).columns)


def test_dashboard_refresh_writes_every_series(spark, data_root):
    out = {r["series"]: r["rows"] for r in catalog.dashboard_refresh(spark, _src(data_root)).collect()}
    assert len(out) == 16 and out["findings_totals"] == out["size_risk_trend"] == 1 and out["headline_kpis"] == 1 and out["carbon_co2e_trend"] in (0, 50)
    assert out["weight_histogram"] % 20 == 0
