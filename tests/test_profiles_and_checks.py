"""Profiles and checks without reference SQL, against brute-force versions
over the same tables, plus small made-up rows with awkward values."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from recordsieve.operators import analytics, consistency, profile
from recordsieve.presets.biochar import SOURCE_TABLES, SPECS
from recordsieve.sources.tables import read_table_set


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.001")


def test_profile_missing_matches_pandas(spark, src):
    got = {(r["table_name"], r["column_name"]): (r["missing"], r["missing_pct"])
           for r in profile.profile_missing(read_table_set(spark, src)).collect()}
    want = {}
    for t in SOURCE_TABLES:
        frame = pq.read_table(f"{src}/{t}.parquet").to_pandas()
        for c in frame.columns:
            # pandas shows both null and NaN as NaN in a float column.
            n = int(frame[c].isna().sum())
            if n:
                want[(t, c)] = (n, round(100.0 * n / len(frame), 1))
    assert set(got) == set(want)
    for k, (n, pct) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(pct, abs=0.051)


def test_profile_tables_matches_files(spark, src):
    names = (*SOURCE_TABLES, "validation_queue", "automation_log")
    rows = profile.profile_tables(read_table_set(spark, src, names)).collect()
    for t in names:
        meta = pq.ParquetFile(f"{src}/{t}.parquet").metadata
        mine = sorted((r for r in rows if r["table_name"] == t), key=lambda r: r["position"])
        assert [r["column_name"] for r in mine] == list(SPECS[t].columns)
        assert {r["table_rows"] for r in mine} == {meta.num_rows}
        assert {r["table_columns"] for r in mine} == {len(SPECS[t].columns)}


def test_outlier_scores_flag_a_planted_outlier(spark):
    # Made-up bags: thirty ordinary weights and one far too heavy.
    rows = [(datetime(2024, 1, 1), "u", f"b{i}", "P", f"{20 + (i % 5) * 0.5}", None, None, None, None, None, None,
             "Sawdust", i) for i in range(30)]
    rows.append((datetime(2024, 1, 1), "u", "b99", "P", "400", None, None, None, None, None, None, "sawdust ", 99))
    bags = spark.createDataFrame(rows, SPECS["bag_production"].schema)
    batches = spark.createDataFrame([], SPECS["biochar_production"].schema)
    out = {r["sheet_row"]: r for r in analytics.weight_outlier_scores(batches, bags).collect()}
    assert out[99]["is_outlier"] and out[99]["feedstock"] == "sawdust"
    assert not any(r["is_outlier"] for k, r in out.items() if k != 99)
    for r in out.values():
        if r["mad"]:
            assert r["robust_z"] == pytest.approx((r["value"] - r["median"]) / (1.4826 * r["mad"]))


def test_resubmitted_rows_with_nulls_and_nan(spark):
    # Made-up batch rows: 2 and 3 repeat 1 exactly (nulls and NaN included);
    # 4 differs only in a null versus a value, so it is no copy.
    base = dict(Timestamp=datetime(2024, 5, 1, 8, 30, 0, 123456), username=None, activity_id="240501-Y0001-M0001",
                biochar_amount_kg=12.5, carbon_content_pct=math.nan)
    names = SPECS["biochar_production"].columns

    def row(sheet_row, **over):
        v = {**base, **over, "sheet_row": sheet_row}
        return tuple(v.get(n) for n in names)

    df = spark.createDataFrame([row(1), row(2), row(3), row(4, username="x")], SPECS["biochar_production"].schema)
    got = sorted(tuple(r) for r in consistency.resubmitted_rows(df, "biochar_production").collect())
    assert got == [("biochar_production", 2, 1, 3), ("biochar_production", 3, 1, 3)]
