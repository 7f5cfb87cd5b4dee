"""Recomputing the dashboard's series for one filter setting.

The dashboard reads the cleaned tables, applies its filter (feedstocks,
users, batch-date range), and shows KPIs, trends, shares, rankings and
event lists. Beside them stands the quality of the data as it came in: what
the rules found in all source rows, whatever the filter. Here every series is a Spark job written to its own folder,
so a front end only ever reads small, precomputed tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.operators import analytics, profile, reports
from recordsieve.presets.biochar import APPLICATIONS, APPLIED_BAGS, BAGS, BATCHES
from recordsieve.sources import sinks


def quality_series(tables: dict[str, DataFrame], findings: DataFrame) -> dict[str, DataFrame]:
    """Totals, findings by rule and by table, and the line of a batch's findings
    on its bags. ``findings`` should be a written table, as all four read it."""
    return {
        "findings_totals": reports.findings_totals(findings),
        "findings_by_rule": reports.findings_by_rule(findings),
        "findings_by_table": reports.findings_by_table(findings),
        "size_risk_trend": analytics.size_risk_trend(reports.findings_per_batch(tables, findings)),
    }


def series(cleaned: dict[str, DataFrame], feedstocks: list[str], users: list[str], start: date, end: date) -> dict[str, DataFrame]:
    batches, bags = cleaned[BATCHES], cleaned[BAGS]
    kept = analytics.filter_batches(batches, feedstocks, users, start, end)
    kept_bags = analytics.bags_of_batches(bags, kept)
    return {
        "headline_kpis": analytics.headline_kpis(kept, kept_bags, cleaned[APPLICATIONS]),
        "production_trend": analytics.production_trend(kept),
        "feedstock_share": analytics.feedstock_share(kept),
        "yield_by_feedstock": analytics.yield_by_feedstock(kept),
        "carbon_ranking": analytics.carbon_ranking(kept),
        "co2e_by_operator": analytics.co2e_by_operator(kept),
        "batch_detail": analytics.batch_detail(kept),
        "weight_histogram": profile.profile_histogram(kept_bags),
        "application_events": analytics.application_events(cleaned[APPLICATIONS]),
        "application_mix": analytics.application_mix(cleaned[APPLICATIONS]),
        "bags_per_event": analytics.bags_per_event(cleaned[APPLIED_BAGS]),
        "carbon_co2e_trend": analytics.carbon_co2e_trend(batches),
    }


def refresh(cleaned: dict[str, DataFrame], tables: dict[str, DataFrame], findings: DataFrame, out_dir: str,
            feedstocks: list[str], users: list[str], start: date, end: date) -> DataFrame:
    """Write every series under ``out_dir`` (independent jobs, submitted
    together); returns ``series, rows`` as read back."""
    todo = series(cleaned, feedstocks, users, start, end) | quality_series(tables, findings)
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(sinks.write_table, df, f"{out_dir}/{name}") for name, df in todo.items()]:
            f.result()
    spark = next(iter(todo.values())).sparkSession
    parts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("series"), "rows") for name in todo]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
