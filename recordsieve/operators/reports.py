"""Run reports built from a run's findings: run-log rows, rollups by rule,
table, record, batch and operator, the review preview and the alert digest.

All of them aggregate first (partial + final) and only then join, so what
crosses the network is a handful of counts per group, never the findings
themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.functions.values import not_blank
from recordsieve.operators.joins import with_one_row
from recordsieve.operators.routing import removed_row_keys, source_rows
from recordsieve.presets.biochar import AUTO_FIXED, BAGS, BATCHES, FLAGGED, SOURCE_TABLES

RUN_LOG_RULE_COLUMNS = {
    "Errors_Comma_Decimal": ("R1",),
    "Errors_Negative": ("R2",),
    "Errors_Missing_Critical": ("R3",),
    "Errors_Duplicate_Bag": ("R4",),
    "Errors_Orphan_Bag": ("R7",),
    "Errors_Weight_Discrepancy": ("R8",),
    "Errors_Future_Date": ("R5a", "R5b", "R5c"),
    "Errors_Invalid_Category": ("R6",),
}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def z(name: str) -> Column:
    """A count column that may be missing after an outer join, as 0."""
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def table_counts(t: dict[str, DataFrame]) -> DataFrame:
    """``sheet, rows`` for the four source tables (four tiny aggregates)."""
    parts = [t[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("sheet"), "rows") for n in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _type_number(col: Column) -> Column:
    return F.regexp_extract(col, r"([0-9]+)", 1).cast("int")


def run_log_summary(
    t: dict[str, DataFrame],
    findings: DataFrame,
    run_timestamp: datetime,
    duration_seconds: int | None = None,
    status: str = "SUCCESS",
    error_message: str | None = None,
) -> DataFrame:
    """Four rows, one per source table, even when it has no findings."""
    per_sheet = findings.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("anomalies_detected"),
        _count_if(F.col("action") == AUTO_FIXED).alias("auto_fixed"),
        _count_if(F.col("action") == FLAGGED).alias("flagged_for_review"),
        F.collect_set(F.struct(_type_number(F.col("anomaly_type")).alias("n"), F.col("anomaly_type").alias("t"))).alias("_types"),
    )
    types = F.array_join(F.transform(F.array_sort(F.col("_types")), lambda x: x["t"]), ", ")
    return (
        table_counts(t).join(per_sheet, "sheet", "left")
        .select(
            F.lit(run_timestamp).cast("timestamp_ntz").alias("run_timestamp"),
            F.col("sheet").alias("sheet_processed"),
            F.col("rows").alias("total_rows_input"),
            F.coalesce("anomalies_detected", F.lit(0)).cast("bigint").alias("anomalies_detected"),
            F.coalesce("auto_fixed", F.lit(0)).cast("bigint").alias("auto_fixed"),
            F.coalesce("flagged_for_review", F.lit(0)).cast("bigint").alias("flagged_for_review"),
            F.coalesce(types, F.lit("")).alias("anomaly_types_found"),
            F.lit(duration_seconds).cast("bigint").alias("duration_seconds"),
            F.lit(status).alias("status"),
            F.lit(error_message).cast("string").alias("error_message"),
        )
    )


def _removed_counts(findings: DataFrame) -> DataFrame:
    return removed_row_keys(findings).groupBy("sheet").agg(F.count(F.lit(1)).alias("removed"))


def run_log_by_rule(t: dict[str, DataFrame], findings: DataFrame, run_timestamp: datetime) -> DataFrame:
    """Four per-table log rows with one count column per rule family.
    Duplicate-owner (R10) and batch-sum (R9) findings count in
    ``Records_Flagged`` and are spelled out in ``Notes``."""
    aggs = [_count_if(F.col("action") == FLAGGED).alias("Records_Flagged")]
    aggs += [_count_if(F.col("rule_id").isin(*rules)).alias(name) for name, rules in RUN_LOG_RULE_COLUMNS.items()]
    aggs += [_count_if(F.col("rule_id") == "R9").alias("_r9"), _count_if(F.col("rule_id") == "R10").alias("_r10")]
    per_sheet = findings.groupBy("sheet").agg(*aggs)
    base = table_counts(t).join(_removed_counts(findings), "sheet", "left").join(per_sheet, "sheet", "left")
    notes = F.concat_ws(
        "; ",
        F.when(z("_r9") > 0, F.format_string("%d batch weight sums disagree with their bags", z("_r9"))),
        F.when(z("_r10") > 0, F.format_string("%d applied bags used by several applications", z("_r10"))),
    )
    removed = z("removed")
    action = F.when(removed > 0, F.format_string("Removed %d rows for review; kept %d", removed, F.col("rows") - removed)) \
        .otherwise(F.lit("No rows removed"))
    return base.select(
        F.lit(run_timestamp).cast("timestamp_ntz").alias("Run_Timestamp"),
        F.col("sheet").alias("Sheet_Processed"),
        F.col("rows").cast("bigint").alias("Records_In"),
        (F.col("rows") - removed).cast("bigint").alias("Records_Clean"),
        z("Records_Flagged").alias("Records_Flagged"),
        *[z(name).alias(name) for name in RUN_LOG_RULE_COLUMNS],
        action.alias("Action_Taken"),
        notes.alias("Notes"),
    )


def before_after_counts(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    removed = F.coalesce(F.col("removed"), F.lit(0)).cast("bigint")
    return table_counts(t).join(_removed_counts(findings), "sheet", "left").select(
        "sheet",
        F.col("rows").cast("bigint").alias("input_rows"),
        (F.col("rows") - removed).cast("bigint").alias("cleaned_rows"),
        removed.alias("removed_rows"),
    )


def findings_by_rule(findings: DataFrame) -> DataFrame:
    """Per rule with findings: counts by action and the first two tables it
    fired on, in source-table order."""
    table_pos = F.create_map(*[x for i, n in enumerate(SOURCE_TABLES) for x in (F.lit(n), F.lit(i))])
    return (
        findings.groupBy("rule_id", "rule_order", "anomaly_type")
        .agg(
            F.count(F.lit(1)).alias("findings"),
            _count_if(F.col("action") == AUTO_FIXED).alias("auto_fixed"),
            _count_if(F.col("action") == FLAGGED).alias("flagged"),
            F.collect_set(F.struct(table_pos[F.col("sheet")].alias("p"), F.col("sheet").alias("s"))).alias("_t"),
        )
        .select(
            "rule_id", F.col("rule_order").cast("int").alias("rule_order"), "anomaly_type", "findings", "auto_fixed", "flagged",
            F.slice(F.transform(F.array_sort("_t"), lambda x: x["s"]), 1, 2).alias("tables"),
        )
    )


def findings_by_table(findings: DataFrame) -> DataFrame:
    per = findings.groupBy("sheet").agg(F.count(F.lit(1)).alias("findings"))
    # The window sees one row for each table.
    total = F.sum("findings").over(Window.partitionBy())
    return per.select("sheet", "findings", (F.lit(100.0) * F.col("findings") / total).alias("share_pct"))


def findings_totals(findings: DataFrame) -> DataFrame:
    return findings.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("action") == AUTO_FIXED).alias("auto_fixed"),
        _count_if(F.col("action") == FLAGGED).alias("needs_review"),
        F.count_distinct("anomaly_type").alias("rule_types_hit"),
    )


def _ranked(df: DataFrame, order: list[Column], n: int, name: str) -> DataFrame:
    """Top ``n`` rows by ``order`` (a ``TakeOrderedAndProject``: each task
    keeps its own top ``n``), numbered 1..n. The numbering window only ever
    sees those ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_offending_records(findings: DataFrame, n: int = 10) -> DataFrame:
    counts = findings.where(not_blank("record_id")).groupBy("record_id").agg(F.count(F.lit(1)).alias("findings"))
    return _ranked(counts, [F.col("findings").desc(), F.col("record_id").asc()], n, "rank").select("rank", "record_id", "findings")


def findings_per_batch(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Findings rolled up to production batches beside their bag counts.

    Each finding already carries the batch id of the row it flags (a batch
    row's id, a bag row's ``production_id``; batch-sum findings their batch),
    so findings are counted per batch without touching the source rows
    again, and bags are counted per ``production_id`` with a partial
    aggregate that absorbs the bulk batch.
    """
    batches, bags = t[BATCHES], t[BAGS]
    batch_ids = batches.where(not_blank("activity_id")).select(F.col("activity_id").alias("batch_id")).distinct()
    bag_counts = bags.where(F.col("production_id").isNotNull()).groupBy(F.col("production_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("bags"))
    per_batch = (findings.where(F.col("sheet").isin(BATCHES, BAGS) & F.col("batch_id").isNotNull())
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("findings")))
    return (
        batch_ids.join(bag_counts, "batch_id", "left").join(per_batch, "batch_id", "left")
        .select("batch_id", F.coalesce("bags", F.lit(0)).cast("bigint").alias("bags"),
                F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"))
    )


def shorten(col: Column, limit: int = 70) -> Column:
    """Messages over ``limit`` characters become ``limit - 3`` plus ``...``."""
    return F.when(F.length(col) <= limit, col).otherwise(F.concat(F.substring(col, 1, limit - 3), F.lit("...")))


def review_preview(findings: DataFrame, n: int = 10) -> DataFrame:
    flagged = findings.where(F.col("action") == FLAGGED)
    order = [F.col("rule_order").asc(), F.col("sheet").asc(), F.col("sheet_row").asc(), F.col("field").asc()]
    top = _ranked(flagged, order, n, "position")
    remaining = flagged.agg(F.greatest(F.count(F.lit(1)) - F.lit(n), F.lit(0)).cast("bigint").alias("remaining"))
    return with_one_row(top, remaining).select(
        "position", "rule_id", "sheet", "sheet_row", "record_id", "description",
        shorten(F.col("description")).alias("short_description"), "remaining",
    )


def new_findings(findings: DataFrame, queue: DataFrame) -> DataFrame:
    """Findings whose (sheet, anomaly_type, record_id) is not yet queued,
    null matching null. Findings without a record id are checked against
    the (few) queue keys without one, so the null id never becomes a hot
    join key."""
    keyed_queue = queue.where(F.col("Record_ID").isNotNull()).select(
        F.col("Sheet").alias("sheet"), "anomaly_type", F.col("Record_ID").alias("record_id")).distinct()
    null_queue = queue.where(F.col("Record_ID").isNull()).select(F.col("Sheet").alias("sheet"), "anomaly_type").distinct()
    keyed = findings.where(F.col("record_id").isNotNull()).join(
        keyed_queue, ["sheet", "anomaly_type", "record_id"], "left_anti")
    unkeyed = findings.where(F.col("record_id").isNull()).alias("f").join(
        null_queue.alias("q"),
        F.col("f.sheet").eqNullSafe(F.col("q.sheet")) & F.col("f.anomaly_type").eqNullSafe(F.col("q.anomaly_type")),
        "left_anti",
    )
    return keyed.unionByName(unkeyed)


def alert_digest(findings: DataFrame, new_count_df: DataFrame) -> DataFrame:
    """Alert rows when the run queued something: new count and flagged
    findings per anomaly type over all of this run's findings. No new
    findings, no rows."""
    per_type = findings.where(F.col("action") == FLAGGED).groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("flagged"))
    return (
        with_one_row(per_type, new_count_df.where(F.col("new_findings") > 0))
        .select(F.col("new_findings").cast("bigint"), "anomaly_type", "flagged")
    )


def findings_by_operator(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Findings attributed to the account that typed the flagged row (each
    finding carries it; batch-sum findings belong to their batch row).
    Rows entered per account come from one partial aggregate per table."""
    flagged_row = F.when(F.col("action") == FLAGGED, F.struct("sheet", "sheet_row"))
    owner_sheet = F.when(F.col("rule_id") == "R9", F.lit(BATCHES)).otherwise(F.col("sheet"))
    per_user = findings.withColumn("sheet", owner_sheet).groupBy("username").agg(
        F.count(F.lit(1)).alias("findings"),
        _count_if(F.col("action") == FLAGGED).alias("flagged"),
        F.count_distinct(flagged_row).alias("rows_flagged"),
    )
    entered = source_rows(t, extra=("username",)).groupBy("username").agg(F.count(F.lit(1)).alias("rows_entered"))
    return (
        per_user.alias("p").join(entered.alias("e"), F.col("p.username").eqNullSafe(F.col("e.username")), "left")
        .select(F.col("p.username").alias("username"), "findings", "flagged", "rows_flagged",
                F.coalesce("rows_entered", F.lit(0)).cast("bigint").alias("rows_entered"))
    )

SUMMARY_LOG_DDL = (
    "run_timestamp timestamp_ntz, sheet_processed string, total_rows_input bigint, anomalies_detected bigint, "
    "auto_fixed bigint, flagged_for_review bigint, anomaly_types_found string, duration_seconds bigint, "
    "status string, error_message string"
)


def failed_run_row(spark, run_timestamp: datetime, duration_seconds: int, error_message: str) -> DataFrame:
    """The summary-log row a failed run leaves behind."""
    return spark.createDataFrame(
        [(run_timestamp, "ALL", None, None, None, None, "", duration_seconds, "FAILED", error_message)], SUMMARY_LOG_DDL)


#: The largest cumulative deviation, in standard deviations times the root of
#: the number of runs, that a steady series exceeds in one case of twenty.
STEADY_LIMIT = 1.358


def error_rate_shifts(log: DataFrame) -> DataFrame:
    """Whether and when the rate of each kind of error in each table changed for
    good, by the cumulative sum of deviations from the mean rate.

    Runs are ordered within one table and kind: one row for each run of the
    log, whatever the size of the validated tables."""
    errors = list(RUN_LOG_RULE_COLUMNS)
    runs = log.distinct().groupBy("Sheet_Processed", "Run_Timestamp").agg(F.sum("Records_In").alias("_in"), *(F.sum(name).alias(name) for name in errors))
    rates = runs.where(F.col("_in") > 0).unpivot(["Sheet_Processed", "Run_Timestamp", "_in"], errors, "error_column", "_errors")
    series = Window.partitionBy("Sheet_Processed", "error_column")
    so_far = series.orderBy("Run_Timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("_x")
    rates = rates.withColumn("_x", F.col("_errors") / F.col("_in")).select(
        "*", F.count("*").over(series).alias("n"), F.avg(x).over(series).alias("_mean"), F.stddev_samp(x).over(series).alias("_dev"),
        (F.max(x).over(series) > F.min(x).over(series)).alias("_varies"), F.row_number().over(series.orderBy("Run_Timestamp")).alias("_k"),
        F.sum(x).over(so_far).alias("_sum"))
    off = F.when(F.col("_k") < F.col("n"), F.abs(F.col("_sum") - F.col("_k") * F.col("_mean")))
    # The first of the runs with the largest deviation.
    peak = F.max(F.struct(off.alias("off"), (-F.col("_k")).alias("k"), "Run_Timestamp", (F.col("_sum") / F.col("_k")).alias("before")))
    total = F.max_by("_sum", "_k")
    found = rates.groupBy("Sheet_Processed", "error_column").agg(
        F.max("n").alias("n"), F.max("_dev").alias("_dev"), F.max("_varies").alias("_varies"), peak.alias("_peak"), total.alias("_total"))
    strength = F.when(F.col("_varies"), F.col("_peak.off") / (F.col("_dev") * F.sqrt("n")))
    found = found.withColumn("strength", strength).withColumn("shifted", F.coalesce(F.col("strength") > STEADY_LIMIT, F.lit(False)))
    after = (F.col("_total") + F.col("_peak.before") * F.col("_peak.k")) / (F.col("n") + F.col("_peak.k"))
    shown = lambda column: F.when(F.col("shifted"), column)
    return found.select(
        F.col("Sheet_Processed").alias("sheet"), "error_column", "n", "strength", "shifted", shown(F.col("_peak.Run_Timestamp")).alias("last_before"),
        shown(F.col("_peak.before")).alias("rate_before"), shown(after).alias("rate_after"))
