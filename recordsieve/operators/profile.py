"""Profiling: table shapes, missing values, numeric summaries, dirty
numbers, value frequencies, histograms and filter domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from recordsieve.functions.values import number, round_half_even, two_digit_year_date
from recordsieve.operators.joins import with_one_row
from recordsieve.operators.quantiles import exact_quantiles
from recordsieve.presets.biochar import BAGS, BATCHES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, Spark SQL type, table rows
    and column count. Row counts are one aggregate per table; the column
    list comes from the schema."""
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(
        [(name, f.name, i + 1, f.dataType.simpleString(), len(df.columns))
         for name, df in tables.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, position int, data_type string, table_columns int",
    )
    rows = _union([df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(n).alias("table_name"), "table_rows")
                   for n, df in tables.items()])
    return meta.join(rows, "table_name").select(
        "table_name", "column_name", "position", "data_type", "table_rows", "table_columns")


def profile_missing(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (null, or NaN in a floating column) per column, only
    columns that have any. One aggregate per table, then unpivoted."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
            aggs.append(F.count(F.when(miss, F.lit(1))).alias(f"m{len(aggs)}"))
        counts = df.agg(*aggs)
        pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i + 1}").alias("missing"))
                 for i, f in enumerate(df.schema.fields)]
        parts.append(
            counts.select(F.col("_rows"), F.explode(F.array(*pairs)).alias("_p"))
            .select(F.lit(name).alias("table_name"), "_p.column_name", "_p.missing", "_rows")
        )
    return (
        _union(parts).where(F.col("missing") > 0)
        .select("table_name", "column_name", "missing",
                round_half_even(F.lit(100.0) * F.col("missing") / F.col("_rows"), 1).alias("missing_pct"))
    )


NUMERIC_COLUMNS = {
    BATCHES: ("biochar_amount_kg", "carbon_content_pct", "feedstock_amount", "co2e_persistent", "co2e_100"),
    BAGS: ("weight",),
}


def numeric_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Long form ``table_name, column_name, v`` of the profiled measures,
    non-null and non-NaN only (bag weight parsed)."""
    parts = []
    for name, cols in NUMERIC_COLUMNS.items():
        df = tables[name]
        vals = [F.struct(F.lit(c).alias("column_name"), (number(c) if name == BAGS else F.col(c)).alias("v")) for c in cols]
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*vals)).alias("_p"))
                     .select("table_name", "_p.column_name", "_p.v"))
    out = _union(parts)
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def profile_numeric(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per
    measure. Quartiles come from :func:`exact_quantiles`, the rest from one
    aggregate."""
    spark = next(iter(tables.values())).sparkSession
    vals = numeric_values(tables).withColumn("_key", F.concat_ws(".", "table_name", "column_name"))
    moments = vals.groupBy("_key").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(vals, "_key", "v", (0.25, 0.5, 0.75)).drop("n")
    keys = spark.createDataFrame(
        [(t, c, f"{t}.{c}") for t, cols in NUMERIC_COLUMNS.items() for c in cols],
        "table_name string, column_name string, _key string")
    return keys.join(moments, "_key", "left").join(quart, "_key", "left").select(
        "table_name", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("q25").alias("p25"), F.col("q50").alias("p50"), F.col("q75").alias("p75"), "max")


def approx_profile_numeric(bags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate weight quartiles per feedstock (null a group of its own)
    with ``percentile_approx``: a bounded sketch per group merged across
    tasks, rank error about ``1 / accuracy``. ``n`` is exact."""
    w = number("weight")
    return (
        bags.select("feedstock_type", w.alias("w")).where(F.col("w").isNotNull())
        .groupBy("feedstock_type")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("w", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        .select("feedstock_type", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def profile_dirty_numbers(bags: DataFrame) -> DataFrame:
    """Smallest parseable weight, rows with a comma in the raw weight and the
    distinct comma texts (deduplicated before they are listed)."""
    has_comma = F.col("weight").contains(",")
    stats = bags.agg(F.min(number("weight")).alias("min_weight"),
                     F.count(F.when(has_comma, F.lit(1))).alias("comma_rows"))
    values = bags.where(has_comma).select("weight").distinct().agg(
        F.sort_array(F.collect_list("weight")).alias("comma_values"))
    return with_one_row(stats, values).select("min_weight", "comma_rows", "comma_values")


def profile_value_counts(batches: DataFrame, applications: DataFrame) -> DataFrame:
    """Frequency of each feedstock and application type, ranked within its
    column. The rank window runs over the distinct values only."""
    counts = _union([
        batches.where(F.col("feedstock_type").isNotNull()).groupBy(F.col("feedstock_type").alias("value")).agg(
            F.count(F.lit(1)).alias("count")).withColumn("column_name", F.lit("feedstock_type")),
        applications.where(F.col("application_type").isNotNull()).groupBy(F.col("application_type").alias("value")).agg(
            F.count(F.lit(1)).alias("count")).withColumn("column_name", F.lit("application_type")),
    ])
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc()))
    return counts.select("column_name", "value", "count", rank.cast("int").alias("rank"))


def profile_histogram(bags: DataFrame, bins: int = 20, by: str = "feedstock_type") -> DataFrame:
    """Equal-width bins of the parsed weight over its whole range, per
    ``by`` value; all bins present (count 0 allowed). The maximum falls in
    the last bin; when all values are equal, everything is in bin 1."""
    w = bags.select(F.col(by), number("weight").alias("x")).where(F.col("x").isNotNull())
    rng = w.agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    binned = with_one_row(w, rng).select(
        by, F.when(F.col("_max") == F.col("_min"), F.lit(1))
        .otherwise(F.least(F.lit(bins), F.lit(1) + F.floor((F.col("x") - F.col("_min")) / width))).cast("int").alias("bin"))
    counts = binned.where(F.col(by).isNotNull()).groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    # The few counts of a group fill its bins; those without one hold 0.
    filled = counts.groupBy(by).agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts"))
    grid = with_one_row(filled, rng).select(by, "_counts", "_min", "_max", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.select(
        by, "bin",
        (F.col("_min") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_min") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0)).cast("bigint").alias("count"),
    )


def profile_filter_domains(batches: DataFrame) -> DataFrame:
    """Distinct feedstocks and users (sorted) and the batch date range."""
    feeds = batches.where(F.col("feedstock_type").isNotNull()).select("feedstock_type").distinct().agg(
        F.sort_array(F.collect_list("feedstock_type")).alias("feedstocks"))
    users = batches.where(F.col("username").isNotNull()).select("username").distinct().agg(
        F.sort_array(F.collect_list("username")).alias("users"))
    d = two_digit_year_date("activity_id")
    dates = batches.agg(F.min(d).alias("first_batch_date"), F.max(d).alias("last_batch_date"))
    return with_one_row(with_one_row(feeds, users), dates)
