"""Ready-to-run queries over a folder of source tables.

Every function here takes ``(spark, source_dir)``, reads the tables it
needs from that folder and returns a DataFrame. Rules are evaluated as of
:data:`REVIEW_DATE` so that results over stored tables do not drift with the
calendar; the jobs in :mod:`recordsieve.plans.jobs` default to today.
Writing queries put their outputs under a fresh folder inside the shared
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsieve.functions.values import is_blank, number
from recordsieve.operators import (
    accountability,
    analytics,
    consistency,
    explanations,
    findings as fnd,
    lookups,
    profile,
    queue as qrep,
    repairs,
    reports,
    routing,
    rules,
    weighings,
)
from recordsieve.plans import jobs
from recordsieve.plans.dashboard import refresh
from recordsieve.presets.biochar import (
    APPLICATIONS,
    APPLIED_BAGS,
    BAGS,
    ALLOWED_APPLICATION_TYPES,
    BATCHES,
    KEEP_FIRST,
    QUEUE,
    RUN_LOG,
    SOURCE_TABLES,
    SPECS,
    RuleConfig,
)
from recordsieve.sources import sinks, text
from recordsieve.sources.tables import attach_row_id, read_table, read_table_set, scan_summary
from recordsieve.sources.workspace import new_run_dir

# The date stored tables are validated as of.
REVIEW_DATE = date(2025, 6, 30)

# The dashboard filter the ready-made dashboard queries use.
DASHBOARD_FEEDSTOCKS = ["Rice straw", "Sawdust"]
DASHBOARD_USERS: list[str] = []
DASHBOARD_START = date(2023, 7, 1)
DASHBOARD_END = date(2024, 6, 30)


def _cfg() -> RuleConfig:
    return RuleConfig(as_of=REVIEW_DATE)


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_table_set(spark, source_dir)


def _findings(t: dict[str, DataFrame]) -> DataFrame:
    """The findings, planned on written statistics of each bag id."""
    spark = t[BAGS].sparkSession
    stats = jobs.materialize(rules.bag_key_stats(t[BAGS], t[APPLIED_BAGS]), new_run_dir(spark, "bag_stats"))
    return rules.all_findings(t, _cfg(), stats)


def _findings_once(spark: SparkSession, t: dict[str, DataFrame], kind: str) -> DataFrame:
    """The findings written once to a fresh run folder and read back, for
    queries that read them more than once (or in several union branches,
    which Catalyst would otherwise each plan from scratch)."""
    return jobs.compute_findings(t, _cfg(), new_run_dir(spark, kind))


def _bag_statistics(t: dict[str, DataFrame], rule: str) -> DataFrame:
    """What a rule joins to by bag id, written to a fresh run folder."""
    return jobs.materialize(rules.BAG_STATISTICS[rule](t), new_run_dir(t[BAGS].sparkSession, "bag_stats"))


def _rule(name: str, doc: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        t = _tables(spark, source_dir)
        statistics = [_bag_statistics(t, name)] if name in rules.BAG_STATISTICS else []
        return rules.RULES[name](t, _cfg(), *statistics)

    run.__doc__ = doc
    run.__name__ = run.__qualname__ = f"rule_{name}"
    return run


rule_comma_decimal = _rule("R1", "Bag weights typed with a decimal comma: repaired when they parse, flagged when not.")
rule_non_negative = _rule("R2", "Every negative weight, CO2e or spc value on bags and batches, one finding per field.")
rule_required = _rule("R3", "Bags with no weight and batches with no carbon content.")
rule_unique_key = _rule("R4", "Every bag row whose bag id occurs more than once, the first copy included.")
rule_future_timestamp = _rule("R5a", "Rows of all four tables submitted after the as-of date.")
rule_future_event_date = _rule("R5b", "Application events dated after the as-of date.")
rule_date_gap = _rule("R5c", "Application events dated more than 30 days after submission.")
rule_allowed_values = _rule("R6", "Application events whose type is not one of the four allowed values.")
rule_foreign_key = _rule("R7", "Applied bags whose bag id matches no produced bag.")
rule_relative_difference = _rule("R8", "Applied bags more than 5 % off the produced bag's last parseable weight.")
rule_sum_reconciliation = _rule("R9", "Batches whose declared output differs from their bag total by more than 0.01 kg.")
rule_single_owner = _rule("R10", "Applied-bag rows of a bag used under two or more applications.")


# ------------------------------------------------------------- scans, ids

def scan_table_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns read for each of the four source tables; a missing table fails the read."""
    return scan_summary(_tables(spark, source_dir))


def attach_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stable row id per source row that follows sheet order (the sheet position itself)."""
    t = _tables(spark, source_dir)
    parts = [attach_row_id(t[n]).select(F.lit(n).alias("sheet"), "sheet_row", "row_id") for n in SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def conform_bag_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag rows projected onto the fixed column list of a text export."""
    return sinks.conform_columns(read_table(spark, source_dir, BAGS))


# -------------------------------------------------------- normalisation

def normalize_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw bag weight beside its parsed value (decimal comma accepted, anything else null)."""
    bags = read_table(spark, source_dir, BAGS)
    return bags.select("sheet_row", "weight", number("weight").alias("weight_value"))


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source row's submission day, and applications' event dates."""
    t = _tables(spark, source_dir)
    parts = []
    for n in SOURCE_TABLES:
        event = F.col("application_date") if n == APPLICATIONS else F.lit(None).cast("date")
        parts.append(t[n].select(F.lit(n).alias("sheet"), "sheet_row", F.to_date("Timestamp").alias("day"),
                                 event.alias("event_date")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def normalize_blanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which bag id, batch id and weight cells count as missing."""
    bags = read_table(spark, source_dir, BAGS)
    return bags.select("sheet_row", is_blank("bag_id").alias("bag_id_blank"),
                       is_blank("production_id").alias("production_id_blank"), is_blank("weight").alias("weight_blank"))


def derive_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batch's yield: output as a percentage of feedstock, rounded per row."""
    return analytics.derive_yield(read_table(spark, source_dir, BATCHES))


def derive_id_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batch's production date read from its id, and a short label."""
    return analytics.derive_id_parts(read_table(spark, source_dir, BATCHES))


def derive_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batch's operator account and short operator label."""
    return analytics.derive_operator(read_table(spark, source_dir, BATCHES))


# --------------------------------------------------------------- lookups

def key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag rows per non-blank bag id."""
    return lookups.key_counts(read_table(spark, source_dir, BAGS))


def key_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-blank produced bag ids."""
    return lookups.key_set(read_table(spark, source_dir, BAGS))


def last_value_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bag id's last parseable weight in sheet order."""
    return lookups.last_value_by_key(read_table(spark, source_dir, BAGS))


def child_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact total of parseable bag weights per production batch id."""
    return lookups.child_sums(read_table(spark, source_dir, BAGS)).select("production_id", "bags", "total_weight")


def owners_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications each applied bag id appears under."""
    return lookups.owners_by_key(read_table(spark, source_dir, APPLIED_BAGS))


# -------------------------------------------------------------- findings

def union_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule's findings in one table, in rule order."""
    return fnd.union_findings(_findings(_tables(spark, source_dir)))


def format_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All findings as review-queue records with empty reviewer fields."""
    return fnd.format_findings(_findings(_tables(spark, source_dir)), datetime.now())


def split_by_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each finding marked as repaired or needing review."""
    return fnd.split_by_action(_findings(_tables(spark, source_dir)))


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag rows with each non-blank bag id kept only at its first sheet position."""
    return routing.dedup_keep_first(read_table(spark, source_dir, BAGS))


def route_by_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows kept after removing rows with a finding that needs review."""
    t = _tables(spark, source_dir)
    return routing.route_by_row(t, _findings_once(spark, t, "route_by_row"))


def route_by_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows kept after removing every row sharing a record id with such a finding."""
    t = _tables(spark, source_dir)
    return routing.route_by_record(t, _findings_once(spark, t, "route_by_record"))


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows routing removes, with their rules. Also writes each table's
    removed rows, all source columns kept, to a quarantine folder."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "quarantine")
    found = jobs.compute_findings(t, _cfg(), run_dir)
    for n in SOURCE_TABLES:
        sinks.write_table(routing.quarantined_table(t[n], n, found), f"{run_dir}/{n}")
    return routing.rejected_rows(t, found)


def measured_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measured and the expected value behind each numeric finding, and who entered it."""
    t = _tables(spark, source_dir)
    return rules.measured_findings(t, _cfg(), _bag_statistics(t, "R8"))


# ---------------------------------------------------------------- sinks

def write_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the four cleaned tables (kept rows) and returns their read-back row counts."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "cleaned")
    found = jobs.compute_findings(t, _cfg(), run_dir)
    return sinks.write_cleaned(spark, jobs.cleaned_tables(t, found), f"{run_dir}/cleaned", jobs.expected_kept(t, found))


def export_cleaned_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the four cleaned tables as CSV files and returns what each of their columns holds."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "text")
    cleaned = jobs.cleaned_tables(t, jobs.compute_findings(t, _cfg(), run_dir))
    return text.export_cleaned(cleaned, f"{run_dir}/text")


def append_new_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue this run's unseen findings beside the stored queue (which is
    only read); returns the appended rows."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "queue")
    queue_dir = f"{run_dir}/{QUEUE}"
    base = read_table(spark, source_dir, QUEUE)
    found = jobs.compute_findings(t, _cfg(), run_dir)
    new = reports.new_findings(found, sinks.read_queue(spark, queue_dir, base))
    return sinks.append_to_queue(spark, queue_dir, fnd.format_findings(new, datetime.now()), "append-new-findings")


def append_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run log after appending this run's four rows beside the
    stored log (which is only read)."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "log")
    log_dir = f"{run_dir}/{RUN_LOG}"
    moment = datetime.now()
    rows = reports.run_log_by_rule(t, jobs.compute_findings(t, _cfg(), run_dir), moment)
    sinks.append_log_rows(spark, log_dir, rows, jobs.new_run_id("append", moment), REVIEW_DATE)
    return sinks.read_log(spark, log_dir, read_table(spark, source_dir, RUN_LOG))


# ----------------------------------------------------------------- jobs

def daily_validation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled job in a fresh store beside the stored queue; returns this run's four log rows."""
    return jobs.daily_validation_run(spark, source_dir, new_run_dir(spark, "daily"), REVIEW_DATE,
                                     jobs.stored_queue(spark, source_dir))


#: Settings of a site that is more lenient than the defaults.
SITE_SETTINGS = RuleConfig(as_of=REVIEW_DATE, max_gap_days=60, weight_tolerance=0.07, sum_tolerance="1",
                           allowed_types=(*ALLOWED_APPLICATION_TYPES, "Donation"), duplicates=KEEP_FIRST)


def validate_with_settings(spark: SparkSession, source_dir: str, config: RuleConfig = SITE_SETTINGS) -> DataFrame:
    """The scheduled job with a site's own settings; returns its findings and whether each removes its row."""
    found, _ = jobs.validate_and_clean(spark, source_dir, new_run_dir(spark, "settings"), queue_base=jobs.stored_queue(spark, source_dir), config=config)
    return found.select("rule_id", "sheet", "field", "sheet_row", "record_id", "action", "removes_row")


def apply_review_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned tables that take back rows whose findings a reviewer approved; returns each removed row's outcome."""
    return jobs.apply_review_decisions(spark, _tables(spark, source_dir), jobs.stored_queue(spark, source_dir), new_run_dir(spark, "review"), _cfg())


def full_rebuild_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-shot rebuild in a fresh store; returns the new queue, one row per finding."""
    return jobs.full_rebuild_run(spark, source_dir, new_run_dir(spark, "rebuild"), REVIEW_DATE)


def detect_only_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and queue without removing rows, in a fresh store; returns the four summary log rows."""
    return jobs.detect_only_run(spark, source_dir, new_run_dir(spark, "detect"), REVIEW_DATE,
                                jobs.stored_queue(spark, source_dir))


# -------------------------------------------------------------- reports

def run_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: input rows, findings, repaired, flagged and rule types seen."""
    t = _tables(spark, source_dir)
    return reports.run_log_summary(t, _findings(t), datetime.now())


def run_log_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: input, clean and flagged counts with one count per rule family."""
    t = _tables(spark, source_dir)
    return reports.run_log_by_rule(t, _findings_once(spark, t, "run_log_by_rule"), datetime.now())


def before_after_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: rows before and after cleaning."""
    t = _tables(spark, source_dir)
    return reports.before_after_counts(t, _findings(t))


def findings_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings per rule, split by action, with the first tables each fired on."""
    return reports.findings_by_rule(_findings(_tables(spark, source_dir)))


def findings_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings per source table and each table's share."""
    return reports.findings_by_table(_findings(_tables(spark, source_dir)))


def findings_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of totals: findings, repaired, needing review, rule types hit."""
    return reports.findings_totals(_findings(_tables(spark, source_dir)))


def top_offending_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten record ids with the most findings."""
    return reports.top_offending_records(_findings(_tables(spark, source_dir)))


def findings_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings rolled up to production batches beside their bag counts."""
    t = _tables(spark, source_dir)
    return reports.findings_per_batch(t, _findings(t))


def review_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten findings needing review, messages shortened, and how many remain."""
    return reports.review_preview(_findings_once(spark, _tables(spark, source_dir), "review_preview"))


def alert_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert content for the findings the stored queue has not seen. Also
    writes the five-row preview that goes with it."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "alert")
    found = jobs.compute_findings(t, _cfg(), run_dir)
    new = reports.new_findings(found, read_table(spark, source_dir, QUEUE))
    new_count = jobs.materialize(new.agg(F.count(F.lit(1)).alias("new_findings")), f"{run_dir}/new_count")
    sinks.write_table(reports.review_preview(found, 5), f"{run_dir}/preview")
    return reports.alert_digest(found, new_count)


def findings_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings per user account that entered the flagged rows."""
    t = _tables(spark, source_dir)
    return reports.findings_by_operator(t, _findings(t))


def review_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and rule type: open items, resolutions and the oldest open finding."""
    return qrep.review_backlog(read_table(spark, source_dir, QUEUE))


def queue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queued findings per detection day and rule type."""
    return qrep.queue_trend(read_table(spark, source_dir, QUEUE))


def queue_current_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per queue key: times queued, first and last detection, latest resolution, record still present."""
    return qrep.queue_current_view(read_table(spark, source_dir, QUEUE), _tables(spark, source_dir))


def queue_recheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which queued findings still occur, and which have been corrected at source."""
    return qrep.queue_recheck(read_table(spark, source_dir, QUEUE), _findings(_tables(spark, source_dir)))


def run_log_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly run-log totals per table, a retried duplicate log row counted once."""
    return qrep.run_log_trend(read_table(spark, source_dir, RUN_LOG))


# ------------------------------------------------------------- profiling

def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns, types and row counts of the six tables."""
    return profile.profile_tables(read_table_set(spark, source_dir, (*SOURCE_TABLES, QUEUE, RUN_LOG)))


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the source tables, columns with any only."""
    return profile.profile_missing(_tables(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the main measures."""
    return profile.profile_numeric(_tables(spark, source_dir))


def approx_profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate bag-weight quartiles per feedstock, within 1 % rank error."""
    return profile.approx_profile_numeric(read_table(spark, source_dir, BAGS))


def profile_dirty_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest parseable bag weight and the raw weights typed with a comma."""
    return profile.profile_dirty_numbers(read_table(spark, source_dir, BAGS))


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and rank of each feedstock and application type."""
    return profile.profile_value_counts(read_table(spark, source_dir, BATCHES), read_table(spark, source_dir, APPLICATIONS))


def profile_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty equal-width bag-weight bins per feedstock."""
    return profile.profile_histogram(read_table(spark, source_dir, BAGS))


def profile_filter_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The values a dashboard can filter on: feedstocks, users, first and last batch date."""
    return profile.profile_filter_domains(read_table(spark, source_dir, BATCHES))


# ------------------------------------------------------------- analytics

def _batches(spark, source_dir):
    return read_table(spark, source_dir, BATCHES)


def yield_by_feedstock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feedstock: mean row yield, total output, mean carbon, total CO2e, batches."""
    return analytics.yield_by_feedstock(_batches(spark, source_dir))


def best_feedstock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feedstock with the highest mean yield and the one with the highest mean carbon."""
    return analytics.best_feedstock(_batches(spark, source_dir))


def batch_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batch with output, carbon, CO2e, yield, bags, operator label and missing-carbon flag."""
    return analytics.batch_detail(_batches(spark, source_dir))


def application_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application type: events, weight, bags and whether the type is valid."""
    return analytics.application_mix(read_table(spark, source_dir, APPLICATIONS))


def _filtered(spark, source_dir):
    return analytics.filter_batches(_batches(spark, source_dir), DASHBOARD_FEEDSTOCKS, DASHBOARD_USERS,
                                    DASHBOARD_START, DASHBOARD_END)


def filter_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches kept by the ready-made dashboard filter."""
    return _filtered(spark, source_dir).select("sheet_row", "activity_id", "feedstock_type", "username", "batch_date")


def bags_of_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bags of the batches the ready-made dashboard filter keeps."""
    return analytics.bags_of_batches(read_table(spark, source_dir, BAGS), _filtered(spark, source_dir)).select(
        "sheet_row", "bag_id", "production_id")


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline totals for filtered batches and their bags, plus all applied weight and bags."""
    kept = _filtered(spark, source_dir)
    bags = analytics.bags_of_batches(read_table(spark, source_dir, BAGS), kept)
    return analytics.headline_kpis(kept, bags, read_table(spark, source_dir, APPLICATIONS))


def production_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Output and CO2e per batch date and feedstock."""
    return analytics.production_trend(_batches(spark, source_dir))


def feedstock_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total output per feedstock and its share."""
    return analytics.feedstock_share(_batches(spark, source_dir))


def carbon_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches ranked by carbon content against a 50 % line, missing values last."""
    return analytics.carbon_ranking(_batches(spark, source_dir))


def co2e_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persistent CO2e and batch count per user account."""
    return analytics.co2e_by_operator(_batches(spark, source_dir))


def application_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application events with a validity flag and a short type label."""
    return analytics.application_events(read_table(spark, source_dir, APPLICATIONS))


def bags_per_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applied bags and their weight per application."""
    return analytics.bags_per_event(read_table(spark, source_dir, APPLIED_BAGS))


def size_yield_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of bag count and yield, its t statistic, p-value and strength."""
    return analytics.size_yield_correlation(_batches(spark, source_dir))


def carbon_co2e_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of CO2e on carbon content at fifty even steps."""
    return analytics.carbon_co2e_trend(_batches(spark, source_dir))


def size_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of findings per batch on bags per batch."""
    t = _tables(spark, source_dir)
    return analytics.size_risk_trend(reports.findings_per_batch(t, _findings(t)))


def batch_mass_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: declared kilograms, bagged total and applied total."""
    t = _tables(spark, source_dir)
    return analytics.batch_mass_balance(t[BATCHES], t[BAGS], t[APPLIED_BAGS])


def declared_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bags whose batch id and applied bags whose application id match no parent row."""
    return analytics.declared_key_check(_tables(spark, source_dir))


def weight_outlier_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust z-scores of bag weights and batch yields within each feedstock."""
    return analytics.weight_outlier_scores(_batches(spark, source_dir), read_table(spark, source_dir, BAGS))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard series for the ready-made filter, from the cleaned
    tables; returns one row per written series with its row count."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "dashboard")
    found = jobs.compute_findings(t, _cfg(), run_dir)
    sinks.write_cleaned(spark, jobs.cleaned_tables(t, found), f"{run_dir}/cleaned")
    cleaned = {n: sinks.read_current(spark, f"{run_dir}/cleaned/{SPECS[n].cleaned_name}") for n in SOURCE_TABLES}
    return refresh(cleaned, t, found, f"{run_dir}/series", DASHBOARD_FEEDSTOCKS, DASHBOARD_USERS, DASHBOARD_START, DASHBOARD_END)


# ----------------------------------------------------------- consistency

def application_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application: declared weight and bags beside the applied bags, with difference flags."""
    t = _tables(spark, source_dir)
    return consistency.application_reconciliation(t[APPLICATIONS], t[APPLIED_BAGS])


def declared_bag_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches whose declared bag count differs from the bag rows logged under them."""
    t = _tables(spark, source_dir)
    return consistency.declared_bag_count_check(t[BATCHES], t[BAGS])


def resubmitted_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows identical to an earlier row except for their sheet position, in all four tables."""
    t = _tables(spark, source_dir)
    parts = [consistency.resubmitted_rows(t[n], n) for n in SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


# -------------------------------------------------------- accountability

def co2e_claim_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persistent CO2e per production month that can be claimed, and that is withheld for faulty batch records."""
    return accountability.co2e_claims(_batches(spark, source_dir), _cfg())


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of clean rows per production batch and per month of submission."""
    t = _tables(spark, source_dir)
    return accountability.quality_scores(t, _findings_once(spark, t, "scorecard"))


def bag_custody_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bag's batches and applications, and whether its chain is whole."""
    t = _tables(spark, source_dir)
    run_dir = new_run_dir(spark, "custody")
    chains = jobs.materialize(accountability.bag_chains(t), f"{run_dir}/chains")
    ids = [jobs.materialize(lookups.key_set(t[n], "activity_id"), f"{run_dir}/{n}") for n in (BATCHES, APPLICATIONS)]
    return accountability.bag_custody(chains, *ids)


def reentry_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed each time a record was entered again, column by column."""
    t = _tables(spark, source_dir)
    parts = [accountability.reentry_changes(t[n], n, SPECS[n].record_key) for n in SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


# ---------------------------------------------------------- explanations

def explain_batch_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sets of up to three bags that close a batch's gap when they are left out or added."""
    t = _tables(spark, source_dir)
    return explanations.explain_differences(t[BATCHES], t[BAGS], _cfg().sum_tolerance)


def link_repair_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each id that points to nothing, the existing ids it was probably meant to be."""
    return repairs.repair_links(_tables(spark, source_dir))


def weight_known_at_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each applied bag's weight against the weight that was on record at that time."""
    t = _tables(spark, source_dir)
    return weighings.compare_weights(t[APPLIED_BAGS], t[BAGS], _cfg().weight_tolerance)


def drilldown_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Output, CO2e and mean yield at every level of feedstock, account and month."""
    return analytics.drilldown_totals(_batches(spark, source_dir))


def error_rate_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the error rate of a source table changed for good, from the run log."""
    return reports.error_rate_shifts(read_table(spark, source_dir, RUN_LOG))
