"""A small hand-worked table set: every rule fires at least once, and the
threshold edges (exactly 30 days, exactly 5 %, a negative or zero divisor,
a batch without bags) sit beside the rows that fire. The values are made up
for the tests. Rules are evaluated as of 2024-12-31.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from recordsieve.presets.biochar import SPECS

AS_OF = date(2024, 12, 31)


def _row(spec_name: str, **values):
    names = SPECS[spec_name].schema.fieldNames()
    return tuple(values.get(n) for n in names)


def _df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([_row(name, **r) for r in rows], SPECS[name].schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    ts = datetime(2024, 11, 1, 9, 0)
    batches = [
        dict(sheet_row=1, activity_id="P1", Timestamp=datetime(2024, 11, 1), biochar_amount_kg=38.5,
             carbon_content_pct=40.0, spc=1.0, feedstock_amount=100.0, feedstock_type="Sawdust", username="operator.1@x"),
        dict(sheet_row=2, activity_id="P2", Timestamp=datetime(2024, 11, 2), biochar_amount_kg=50.0,
             carbon_content_pct=None, spc=1.0, feedstock_amount=120.0, feedstock_type="Sawdust", username="operator.2@x"),
        dict(sheet_row=3, activity_id="P3", Timestamp=datetime(2025, 2, 1), biochar_amount_kg=10.0,
             carbon_content_pct=80.0, spc=-1.0, feedstock_amount=30.0, feedstock_type="Rice straw", username="operator.1@x"),
    ]
    bags = [
        dict(sheet_row=1, bag_id="b1", production_id="P1", weight="18,5", Timestamp=ts),
        dict(sheet_row=2, bag_id="b2", production_id="P1", weight="20", Timestamp=ts),
        dict(sheet_row=3, bag_id="b3", production_id="P2", weight="-5", Timestamp=ts),
        dict(sheet_row=4, bag_id="b4", production_id="P2", weight=None, Timestamp=ts),
        dict(sheet_row=5, bag_id="b5", production_id="P2", weight="10", Timestamp=ts),
        dict(sheet_row=6, bag_id="b5", production_id="P2", weight="12", Timestamp=ts),
        dict(sheet_row=7, bag_id="b6", production_id="P2", weight="0", Timestamp=ts),
    ]
    apps = [
        dict(sheet_row=1, activity_id="A1", Timestamp=datetime(2024, 11, 10), application_date=date(2024, 12, 10),
             application_type="Sale-Pure Biochar"),
        dict(sheet_row=2, activity_id="A2", Timestamp=datetime(2024, 11, 10), application_date=date(2024, 12, 11),
             application_type="Sale-Pure Biochar"),
        dict(sheet_row=3, activity_id="A3", Timestamp=datetime(2024, 12, 31), application_date=date(2025, 1, 1),
             application_type="Gift"),
    ]
    applied = [
        dict(sheet_row=1, application_id="A1", bag_id="b1", bag_weight=18.5, Timestamp=ts),
        dict(sheet_row=2, application_id="A2", bag_id="b1", bag_weight=18.5, Timestamp=ts),
        dict(sheet_row=3, application_id="A1", bag_id="b2", bag_weight=21.0, Timestamp=ts),
        dict(sheet_row=4, application_id="A1", bag_id="b2", bag_weight=22.0, Timestamp=ts),
        dict(sheet_row=5, application_id="A1", bag_id="b5", bag_weight=12.0, Timestamp=ts),
        dict(sheet_row=6, application_id="A3", bag_id="b9", bag_weight=7.0, Timestamp=ts),
        dict(sheet_row=7, application_id="A3", bag_id="b3", bag_weight=5.0, Timestamp=ts),
        dict(sheet_row=8, application_id="A3", bag_id="b6", bag_weight=3.0, Timestamp=ts),
    ]
    return {
        "biochar_production": _df(spark, "biochar_production", batches),
        "bag_production": _df(spark, "bag_production", bags),
        "biochar_application": _df(spark, "biochar_application", apps),
        "bag_application": _df(spark, "bag_application", applied),
    }


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {n: spark.createDataFrame([], SPECS[n].schema) for n in
            ("biochar_production", "bag_production", "biochar_application", "bag_application")}
