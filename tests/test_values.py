"""Edge values of the column expressions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from recordsieve.functions.values import (
    is_blank,
    last_chars,
    number,
    operator_label,
    operator_name,
    ratio_pct,
    two_digit_year_date,
)


def _one(spark, ddl, rows, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


@pytest.mark.parametrize("text,expected", [
    ("18,15", 18.15), (" 7 ", 7.0), ("1e3", 1000.0), ("-5", -5.0), ("\t21.6\t", 21.6), ("2.019e1", 20.19),
    ("", None), ("abc", None), ("nan", None), ("NaN", None), ("1d", None), ("18.2kg", None), ("1,234.5", None),
    ("inf", None), ("1e999", None), (None, None), (".5", None), ("5.", None),
])
def test_number(spark, text, expected):
    assert _one(spark, "w string", [(text,)], number("w")) == [expected]


@pytest.mark.parametrize("text,expected", [
    (None, True), ("", True), (" ", True), ("\t", True), ("NaN", True), ("None", True), ("NaT", True),
    (" nan ", True), ("0", False), ("abc", False), ("null", False),
])
def test_blank(spark, text, expected):
    assert _one(spark, "w string", [(text,)], is_blank("w")) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("241101-Y0001-M0002", date(2024, 11, 1)), ("991231-x", date(1999, 12, 31)), ("690101", date(1969, 1, 1)),
    ("680101", date(2068, 1, 1)), ("24x101-a", None), ("240230-a", None), ("2401", None), (None, None),
])
def test_two_digit_year_date(spark, text, expected):
    assert _one(spark, "s string", [(text,)], two_digit_year_date("s")) == [expected]


def test_yield_rounds_per_row_with_ties_to_even(spark):
    rows = [(1.0, 8.0), (10.0, 0.0), (None, 5.0), (float("nan"), 5.0), (-5.0, 10.0), (1.0, 3.0)]
    got = _one(spark, "a double, b double", rows, ratio_pct("a", "b"))
    assert got == [12.5, None, None, None, -50.0, 33.33]


def test_operator_and_labels(spark):
    rows = [("operator.7@mail",), ("OPERATOR.7",), ("admin",), (None,), ("x operator.12 operator.3",)]
    assert _one(spark, "u string", rows, operator_name("u")) == ["operator.7", None, None, None, "operator.12"]
    assert _one(spark, "u string", rows, operator_label("u")) == ["Op 7", None, None, None, "Op 12"]
    got = _one(spark, "s string", [("241101-Y0001-M0002 ",), ("abc",), (None,)], last_chars(F.col("s"), 6))
    assert got == ["-M0002 "[-6:], "abc", None]
