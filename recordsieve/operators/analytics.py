"""Dashboard and notebook analytics over the batch, bag and application
tables: yields, rankings, filters, KPIs, trends, correlations, mass
balance, key checks and outlier scores.

Grouping follows the dashboard: groups are values exactly as stored, null
group keys are left out and an all-null sum is 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.stats import ls_slope, pearson_r, t_test_p_value
from recordsieve.functions.values import (
    double_missing,
    last_chars,
    nan_to_null,
    not_blank,
    number,
    operator_label,
    operator_name,
    ratio_pct,
    two_digit_year_date,
)
from recordsieve.operators.joins import join_checked, with_one_row
from recordsieve.operators.ranking import global_row_number
from recordsieve.presets.biochar import ALLOWED_APPLICATION_TYPES
from recordsieve.sources.workspace import new_run_dir


def yield_pct() -> Column:
    """Batch yield: output as a percentage of feedstock, two decimals,
    ties to even; null on null, NaN or zero feedstock."""
    return ratio_pct("biochar_amount_kg", "feedstock_amount")


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def derive_yield(batches: DataFrame) -> DataFrame:
    return batches.select("sheet_row", "activity_id", yield_pct().alias("yield_pct"))


def derive_id_parts(batches: DataFrame) -> DataFrame:
    return batches.select("sheet_row", "activity_id", two_digit_year_date("activity_id").alias("batch_date"),
                          last_chars(F.col("activity_id"), 6).alias("label"))


def derive_operator(batches: DataFrame) -> DataFrame:
    return batches.select("sheet_row", "username", operator_name("username").alias("operator"),
                          operator_label("username").alias("operator_label"))


def yield_by_feedstock(batches: DataFrame) -> DataFrame:
    """Per feedstock: mean of row yields (not a ratio of sums), total kg,
    mean carbon, total persistent CO2e and batches."""
    return (
        batches.where(F.col("feedstock_type").isNotNull())
        .groupBy("feedstock_type")
        .agg(
            F.avg(yield_pct()).alias("mean_yield"),
            _sum0("biochar_amount_kg").alias("total_kg"),
            F.avg(nan_to_null("carbon_content_pct")).alias("mean_carbon"),
            _sum0("co2e_persistent").alias("total_co2e"),
            F.count("activity_id").alias("batches"),
        )
    )


def best_feedstock(batches: DataFrame) -> DataFrame:
    """The feedstock with the highest mean yield and the one with the
    highest mean carbon (ties to the smallest name); one row, nulls when a
    side has no value."""
    per = yield_by_feedstock(batches)

    def best(metric: str) -> tuple[Column, Column]:
        pick = F.when(F.col(metric).isNotNull(), F.struct((-F.col(metric)).alias("m"), F.col("feedstock_type").alias("f")))
        return F.min_by("feedstock_type", pick), F.max(metric)

    (yf, yv), (cf, cv) = best("mean_yield"), best("mean_carbon")
    return per.agg(yf.alias("best_yield_feedstock"), yv.alias("best_yield_pct"),
                   cf.alias("best_carbon_feedstock"), cv.alias("best_carbon_pct"))


def batch_detail(batches: DataFrame) -> DataFrame:
    return batches.select(
        "sheet_row", "activity_id", "feedstock_type", "biochar_amount_kg",
        nan_to_null("carbon_content_pct").alias("carbon"), "co2e_persistent", yield_pct().alias("yield_pct"),
        "number_of_bags", operator_label("username").alias("operator_label"),
        double_missing("carbon_content_pct").alias("missing_carbon"),
    )


def application_mix(applications: DataFrame, allowed: tuple[str, ...] = ALLOWED_APPLICATION_TYPES) -> DataFrame:
    return (
        applications.where(F.col("application_type").isNotNull())
        .groupBy("application_type")
        .agg(F.count("activity_id").alias("events"), _sum0("total_weight").alias("weight"),
             F.coalesce(F.sum("number_of_bags"), F.lit(0)).cast("bigint").alias("bags"))
        .withColumn("valid", F.col("application_type").isin(*allowed))
    )


def filter_batches(batches: DataFrame, feedstocks: list[str], users: list[str], start: date, end: date) -> DataFrame:
    """Dashboard filter: exact feedstock and user lists (an empty list keeps
    everything) and an inclusive batch-date range (a null date fails)."""
    d = two_digit_year_date("activity_id")
    cond = d.between(F.lit(start), F.lit(end))
    if feedstocks:
        cond = cond & F.col("feedstock_type").isin(*feedstocks)
    if users:
        cond = cond & F.col("username").isin(*users)
    return batches.where(F.coalesce(cond, F.lit(False))).withColumn("batch_date", d)


def bags_of_batches(bags: DataFrame, kept_batches: DataFrame) -> DataFrame:
    """Bags whose ``production_id`` is the id of a kept batch; a bag is
    listed once even if its batch row repeats (semi join)."""
    ids = kept_batches.where(F.col("activity_id").isNotNull()).select(F.col("activity_id").alias("production_id"))
    return bags.join(ids, "production_id", "left_semi")


def headline_kpis(kept_batches: DataFrame, kept_bags: DataFrame, applications: DataFrame) -> DataFrame:
    kpis = kept_batches.agg(
        _sum0("biochar_amount_kg").alias("total_kg"),
        _sum0("co2e_persistent").alias("total_co2e_kg"),
        F.avg(yield_pct()).alias("mean_yield"),
        F.count(F.lit(1)).alias("batches"),
    ).withColumn("total_co2e_t", F.col("total_co2e_kg") / F.lit(1000.0))
    bag_n = kept_bags.agg(F.count(F.lit(1)).alias("bags"))
    applied = applications.agg(_sum0("total_weight").alias("applied_kg"),
                               F.coalesce(F.sum("number_of_bags"), F.lit(0)).cast("bigint").alias("applied_bags"))
    return with_one_row(with_one_row(kpis, bag_n), applied).select(
        "total_kg", "total_co2e_kg", "total_co2e_t", "mean_yield", "batches", "bags", "applied_kg", "applied_bags")


def production_trend(batches: DataFrame) -> DataFrame:
    d = two_digit_year_date("activity_id")
    return (
        batches.select(d.alias("batch_date"), "feedstock_type", "biochar_amount_kg", "co2e_persistent")
        .where(F.col("batch_date").isNotNull() & F.col("feedstock_type").isNotNull())
        .groupBy("batch_date", "feedstock_type")
        .agg(_sum0("biochar_amount_kg").alias("output_kg"), _sum0("co2e_persistent").alias("co2e_kg"),
             F.count(F.lit(1)).alias("batches"))
    )


def feedstock_share(batches: DataFrame) -> DataFrame:
    per = batches.where(F.col("feedstock_type").isNotNull()).groupBy("feedstock_type").agg(
        _sum0("biochar_amount_kg").alias("total_kg"))
    total = per.agg(F.sum("total_kg").alias("_all"))
    return with_one_row(per, total).select(
        "feedstock_type", "total_kg", F.try_divide(F.lit(100.0) * F.col("total_kg"), F.col("_all")).alias("share_pct"))


def carbon_ranking(batches: DataFrame, line: float = 50.0) -> DataFrame:
    """Every batch row ranked by carbon content, highest first, missing
    last (shown as 0), ties by sheet row; ``above_line`` against ``line``."""
    missing = double_missing("carbon_content_pct")
    rows = batches.select(
        "sheet_row", "activity_id", last_chars(F.col("activity_id"), 6).alias("label"),
        F.when(missing, F.lit(0.0)).otherwise(F.col("carbon_content_pct")).alias("carbon_shown"),
        missing.alias("missing"),
        F.coalesce(~missing & (F.col("carbon_content_pct") > F.lit(line)), F.lit(False)).alias("above_line"),
        F.when(~missing, F.col("carbon_content_pct")).alias("_c"),
    )
    ranked = global_row_number(rows, [F.col("_c").desc_nulls_last(), F.col("sheet_row").asc()])
    return ranked.select("rank", "sheet_row", "activity_id", "label", "carbon_shown", "missing", "above_line")


def co2e_by_operator(batches: DataFrame) -> DataFrame:
    return (
        batches.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(_sum0("co2e_persistent").alias("total_co2e"), F.count("activity_id").alias("batches"))
        .withColumn("operator_label", operator_label("username"))
    )


def application_events(applications: DataFrame, allowed: tuple[str, ...] = ALLOWED_APPLICATION_TYPES) -> DataFrame:
    label = F.replace(F.replace(F.col("application_type"), F.lit("Application-"), F.lit("")), F.lit("Sale-"), F.lit("Sale: "))
    return applications.select(
        "sheet_row", "activity_id", "application_type", label.alias("type_label"), "number_of_bags", "total_weight",
        "application_date", F.coalesce(F.col("application_type").isin(*allowed), F.lit(False)).alias("valid"))


def bags_per_event(applied: DataFrame) -> DataFrame:
    return (
        applied.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(F.count("bag_id").alias("bags"), _sum0("bag_weight").alias("total_weight"))
        .withColumn("event_label", last_chars(F.col("application_id"), 6))
    )


def size_yield_correlation(batches: DataFrame) -> DataFrame:
    """Pearson r of bag count against yield over complete pairs, its t
    statistic, two-sided p-value and a strength label."""
    pairs = batches.select(F.col("number_of_bags").cast("double").alias("x"), yield_pct().alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), pearson_r("x", "y").alias("r"))
    r, n = F.col("r"), F.col("n")
    t = F.when((n >= 3) & r.isNotNull() & (F.abs(r) != 1.0), r * F.sqrt((n - 2) / (F.lit(1.0) - r * r)))
    strength = (F.when(F.abs(r) < 0.3, F.lit("weak")).when(F.abs(r) < 0.7, F.lit("medium"))
                .when(r.isNotNull(), F.lit("strong")))
    with_t = agg.select("n", "r", t.alias("t"), strength.alias("strength"))
    return with_t.select("n", "r", "t", t_test_p_value(F.col("t"), F.col("n") - 2).alias("p_value"), "strength")


def _line_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    slope = ls_slope(x, y)
    return points.agg(
        F.count(F.lit(1)).alias("n"), slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.min(x).alias("_min"), F.max(x).alias("_max"))


def carbon_co2e_trend(batches: DataFrame, steps: int = 50) -> DataFrame:
    """Least-squares line of persistent CO2e on carbon content over all
    complete pairs, evaluated at ``steps`` even steps across the carbon
    range. No pairs, no rows."""
    pairs = batches.select(F.col("carbon_content_pct").alias("x"), F.col("co2e_persistent").alias("y")).where(
        ~double_missing("x") & ~double_missing("y"))
    fit = _line_fit(pairs, "x", "y").where(F.col("n") > 0)
    step = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    xs = F.col("_min") + F.col("step") * (F.col("_max") - F.col("_min")) / F.lit(float(steps - 1))
    return fit.select("*", step).select(
        F.col("step").cast("int"), xs.alias("x"), (F.col("slope") * xs + F.col("intercept")).alias("y"),
        "n", "slope", "intercept")


def size_risk_trend(per_batch: DataFrame) -> DataFrame:
    """Least-squares line of findings on bags over the per-batch rollup."""
    pts = per_batch.select(F.col("bags").cast("double").alias("x"), F.col("findings").cast("double").alias("y"))
    return _line_fit(pts, "x", "y").select("n", "slope", "intercept")


def batch_mass_balance(batches: DataFrame, bags: DataFrame, applied: DataFrame) -> DataFrame:
    """Declared kilograms beside bagged and applied totals per batch id.
    Bags and applied bags are reduced to one row per ``production_id``
    (partial aggregates absorb the bulk batch) before the joins."""
    ids = (batches.where(not_blank("activity_id"))
           .groupBy(F.col("activity_id").alias("batch_id"))
           .agg(F.sum(nan_to_null("biochar_amount_kg")).alias("declared")))
    w = number("weight")
    bagged = (bags.select(F.col("production_id").alias("batch_id"), w.alias("_w")).where(
        F.col("batch_id").isNotNull() & F.col("_w").isNotNull())
        .groupBy("batch_id").agg(F.sum("_w").alias("bagged_kg"), F.count(F.lit(1)).alias("bags")))
    used = (applied.where(F.col("production_id").isNotNull())
            .groupBy(F.col("production_id").alias("batch_id"))
            .agg(_sum0("bag_weight").alias("applied_kg"), F.count(F.lit(1)).alias("applied_bags")))
    return ids.join(bagged, "batch_id", "left").join(used, "batch_id", "left").select(
        "batch_id", "declared",
        F.coalesce("bagged_kg", F.lit(0.0)).alias("bagged_kg"), F.coalesce("bags", F.lit(0)).cast("bigint").alias("bags"),
        F.coalesce("applied_kg", F.lit(0.0)).alias("applied_kg"),
        F.coalesce("applied_bags", F.lit(0)).cast("bigint").alias("applied_bags"))


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Child rows whose non-blank key matches no non-blank parent key. The
    tables are joined as they are read, so that Spark can split a parent that
    has very many child rows."""
    parents = parent.where(not_blank(parent_key)).select(F.col(parent_key).alias(key))
    return child.where(not_blank(key)).join(parents, key, "left_anti").select(
        F.lit(relation).alias("relation"), "sheet_row", F.col(key).alias("key_value"))


def declared_key_check(t: dict[str, DataFrame]) -> DataFrame:
    """The two declared links the rules leave unchecked: bags to batches and
    applied bags to applications."""
    return _orphans(t["bag_production"], "production_id", t["biochar_production"], "activity_id",
                    "bag_production.production_id").unionByName(
        _orphans(t["bag_application"], "application_id", t["biochar_application"], "activity_id",
                 "bag_application.application_id"))


ROBUST_Z_LIMIT = 3.5


def _robust_scores(values: DataFrame, group: str, accuracy: int) -> DataFrame:
    """Robust z-scores per group: (x - median) / (1.4826 x MAD), with the
    median and MAD from ``percentile_approx`` sketches (bounded memory per
    group, merged across tasks).

    Groups are few and large, so joining the per-group statistics back by
    group in a shuffle would send a whole group to one task; the statistics
    are written, counted and broadcast when they are small (one row per
    group), and shuffled only beyond the row limit.
    """
    spark = values.sparkSession
    run_dir = new_run_dir(spark, "outliers")
    med = values.groupBy(group).agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    med = _written(med, f"{run_dir}/median")
    dev = join_checked(values, med, group, "left").withColumn("_d", F.abs(F.col("value") - F.col("median")))
    mad = _written(dev.groupBy(group).agg(F.percentile_approx("_d", 0.5, accuracy).alias("mad")), f"{run_dir}/mad")
    stats = _written(med.join(mad, group), f"{run_dir}/stats")
    scale = F.col("mad") * F.lit(1.4826)
    z = F.try_divide(F.col("value") - F.col("median"), scale)
    return join_checked(values, stats, group, "left").withColumn("robust_z", z).withColumn(
        "is_outlier", F.coalesce(F.abs(F.col("robust_z")) > F.lit(ROBUST_Z_LIMIT), F.lit(False)))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def weight_outlier_scores(batches: DataFrame, bags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Bag weights and batch yields scored against others of the same
    feedstock (trimmed, lower-cased, so spelling variants pool together).
    A row is an outlier when its robust z-score exceeds 3.5 in size."""
    feed = F.lower(F.trim(F.col("feedstock_type")))
    bag_vals = bags.select(F.lit("bag_production").alias("sheet"), "sheet_row", F.col("bag_id").alias("record_id"),
                           feed.alias("feedstock"), F.lit("weight").alias("metric"), number("weight").alias("value"))
    batch_vals = batches.select(F.lit("biochar_production").alias("sheet"), "sheet_row",
                                F.col("activity_id").alias("record_id"), feed.alias("feedstock"),
                                F.lit("yield_pct").alias("metric"), yield_pct().alias("value"))
    vals = bag_vals.unionByName(batch_vals).where(F.col("value").isNotNull() & F.col("feedstock").isNotNull())
    vals = vals.withColumn("_g", F.concat_ws("|", "metric", "feedstock"))
    return _robust_scores(vals, "_g", accuracy).select(
        "sheet", "sheet_row", "record_id", "feedstock", "metric", "value", "median", "mad", "robust_z", "is_outlier")


DRILLDOWN = ("feedstock_type", "username", "month")


def drilldown_totals(batches: DataFrame) -> DataFrame:
    """Batches, output, CO2e and mean yield for every subset of feedstock,
    account and production month, from one scan.

    ``level`` names the subset, so a null that stands for "all" differs from
    one in the data. An empty table has its grand total, too."""
    amount = lambda name: F.coalesce(nan_to_null(name), F.lit(0.0))
    month = F.trunc(two_digit_year_date("activity_id"), "month")
    rows = batches.select("feedstock_type", "username", month.alias("month"), F.lit(1).alias("_batch"), amount("biochar_amount_kg").alias("_kg"),
                          amount("co2e_persistent").alias("_co2e"), yield_pct().alias("_yield"))
    # A row that counts nowhere gives rise to the grand total of no batches.
    none = batches.sparkSession.createDataFrame([(None, None, None, 0, 0.0, 0.0, None)], rows.schema)
    parts = [F.when(F.grouping(name) == 0, F.lit(name)) for name in DRILLDOWN]
    totals = rows.unionByName(none).cube(*DRILLDOWN).agg(
        F.concat_ws("+", *parts).alias("level"), F.sum("_batch").alias("batches"), F.sum("_kg").alias("output_kg"),
        F.sum("_co2e").alias("co2e_kg"), F.avg("_yield").alias("mean_yield"))
    level = F.when(F.col("level") == "", F.lit("all")).otherwise(F.col("level"))
    totals = totals.withColumn("level", level).where((F.col("batches") > 0) | (F.col("level") == "all"))
    return totals.select("level", *DRILLDOWN, "batches", "output_kg", "co2e_kg", "mean_yield")
