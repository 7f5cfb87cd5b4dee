"""Each query against its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import os

import compare
import pytest

from recordsieve.operators.reference_sql import REFERENCE_SQL, UNCOMPARED
from recordsieve.plans import catalog

# Query name -> catalog function, for the queries that have reference SQL.
RUNNERS = {
    "attach_row_id": catalog.attach_row_ids,
    "conform_columns": catalog.conform_bag_columns,
}


def _runner(name):
    return RUNNERS.get(name) or getattr(catalog, name)


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_dirs(), ids=lambda p: os.path.basename(p))
def source(request):
    return request.param, compare.duck(request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, source, name):
    source_dir, con = source
    df = _runner(name)(spark, source_dir)
    cols, got = compare.spark_rows(df, UNCOMPARED.get(name, ()))
    want = compare.duck_rows(con, REFERENCE_SQL[name], cols)
    only_spark, only_sql = compare.diff(got, want)
    assert got == want, f"spark-only {only_spark}; sql-only {only_sql}"
