"""The twelve validation rules.

A rule maps source tables to *findings*: one row per defect on one row and
field. Every finding has the columns ``sheet, anomaly_type, field,
record_id, sheet_row, original_value, action, description, rule_id``; a
rule's own query adds the measured values behind it.

Row-local rules (R1-R3, R5a-R5c, R6) are :class:`RowCheck` objects: a
condition plus the finding's columns. They can run one at a time, or all of
a table's checks can be fused into one projection that builds an array of
optional findings per row and explodes it, so the table is scanned once.

Relational rules (R4, R7-R10) aggregate by key first and join the small
aggregate back. Keys are compared exactly as stored and blank keys are
dropped before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.cols import as_col
from recordsieve.functions.values import (
    day_of,
    beyond_decimal,
    differ,
    exact_decimal,
    is_blank,
    not_blank,
    number,
    two_decimals,
)
from recordsieve.operators.lookups import distinct_pairs
from recordsieve.presets.biochar import (
    APPLICATIONS,
    APPLIED_BAGS,
    AUTO_FIXED,
    BAGS,
    BATCHES,
    FLAGGED,
    KEEP_FIRST,
    RuleConfig,
)

# Rule ids in rule order; the position (1-based) is ``rule_order``.
RULE_IDS = ("R1", "R2", "R3", "R4", "R5a", "R5b", "R5c", "R6", "R7", "R8", "R9", "R10")
RULE_ORDER = {rule: i + 1 for i, rule in enumerate(RULE_IDS)}
# Rules whose findings only report and never remove a row.
REPORT_ONLY_RULES = ("R9",)

# What the combined findings table carries for every finding.
# Besides the finding itself it keeps the flagged row's ``username`` and the
# batch id the row belongs to (``production_id`` of a bag, ``activity_id`` of
# a batch), so rollups by operator or batch need no join back to the tables.
# ``removes_row`` tells whether the finding takes its row out of the cleaned
# table.
FINDING_COLUMNS = ("rule_id", "rule_order", "sheet", "anomaly_type", "field", "record_id", "sheet_row",
                   "original_value", "action", "description", "suggested_value", "username", "batch_id", "removes_row")


def anomaly_type(rule_id: str) -> str:
    """``R5b`` -> ``TYPE 5``, ``R10`` -> ``TYPE 10``."""
    return "TYPE " + rule_id[1:].rstrip("abc")


def _text(col) -> Column:
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


@dataclass
class RowCheck:
    """A rule that looks at one row at a time.

    ``measured`` and ``expected`` are the numbers behind a finding, if it has
    any. ``removes`` can let the rows of some findings stay."""

    rule_id: str
    sheet: str
    field_name: str
    record_key: str
    condition: Column
    original_value: Column
    description: Column
    action: Column = field(default_factory=lambda: F.lit(FLAGGED))
    suggested_value: Column = field(default_factory=lambda: F.lit(None).cast("double"))
    extras: dict[str, Column] = field(default_factory=dict)
    batch_key: str | None = None
    measured: Column = field(default_factory=lambda: F.lit(None).cast("double"))
    expected: Column = field(default_factory=lambda: F.lit(None).cast("double"))
    removes: Column = field(default_factory=lambda: F.lit(True))

    def _common(self) -> dict[str, Column]:
        return {
            "sheet": F.lit(self.sheet),
            "anomaly_type": F.lit(anomaly_type(self.rule_id)),
            "field": F.lit(self.field_name),
            "record_id": F.col(self.record_key).cast("string"),
            "sheet_row": F.col("sheet_row").cast("bigint"),
            "original_value": self.original_value.cast("string"),
            "action": self.action,
            "description": self.description.cast("string"),
            "rule_id": F.lit(self.rule_id),
        }

    def findings(self, df: DataFrame) -> DataFrame:
        """This rule alone: its findings with its own extra columns."""
        cols = [c.alias(n) for n, c in self._common().items()]
        cols += [c.alias(n) for n, c in self.extras.items()]
        return df.where(self.condition).select(*cols)

    def measurements(self, df: DataFrame) -> DataFrame:
        """This rule's findings with the numbers behind them."""
        common = self._common()
        return df.where(self.condition).select(
            *(common[n].alias(n) for n in ("rule_id", "sheet", "field", "sheet_row", "record_id")),
            self.measured.cast("double").alias("measured"),
            self.expected.cast("double").alias("expected"),
            (self.measured - self.expected).cast("double").alias("difference"),
            F.col("username").cast("string").alias("username"),
            common["description"].alias("description"),
        )

    def as_struct(self) -> Column:
        """An optional finding in the combined shape (null when it passes)."""
        common = self._common()
        parts = [F.lit(self.rule_id).alias("rule_id"), F.lit(RULE_ORDER[self.rule_id]).alias("rule_order")]
        parts += [common[n].alias(n) for n in FINDING_COLUMNS[2:10]]
        parts.append(self.suggested_value.cast("double").alias("suggested_value"))
        parts.append(F.col("username").cast("string").alias("username"))
        batch = F.col(self.batch_key) if self.batch_key else F.lit(None)
        parts.append(batch.cast("string").alias("batch_id"))
        removes = self.removes & (self.action == FLAGGED) if self.rule_id not in REPORT_ONLY_RULES else F.lit(False)
        parts.append(removes.alias("removes_row"))
        return F.when(self.condition, F.struct(*parts))


def fused_findings(df: DataFrame, checks: list[RowCheck]) -> DataFrame:
    """Run several row checks over one scan: build an array of optional
    findings per row, keep the non-null ones and explode."""
    # Explode first and drop the empty slots after: a lambda filter on the
    # array would run the whole struct-building subtree without codegen.
    arr = F.array(*[c.as_struct() for c in checks])
    return df.select(F.explode(arr).alias("_f")).where(F.col("_f").isNotNull()).select("_f.*")


def split_findings(df: DataFrame, checks: list[RowCheck]) -> DataFrame:
    """The findings of checks that report the same columns, in the shape of
    :meth:`RowCheck.findings`, from one scan."""
    slots = []
    for c in checks:
        columns = [col.alias(n) for n, col in (c._common() | c.extras).items()]
        slots.append(F.when(c.condition, F.struct(*columns)))
    return df.select(F.explode(F.array(*slots)).alias("_f")).where(F.col("_f").isNotNull()).select("_f.*")


# ---------------------------------------------------------------- row checks

def comma_decimal_check(weight: Column | None = None) -> RowCheck:
    """R1: a bag weight typed with a comma. Repaired (and reported) when it
    parses; flagged for review when it does not (``1,234.5``). ``weight`` is
    the parsed weight when the caller has computed it already."""
    repaired = number("weight") if weight is None else weight
    return RowCheck(
        "R1", BAGS, "weight", "bag_id", batch_key="production_id",
        condition=F.col("weight").contains(","),
        original_value=F.col("weight"),
        description=F.when(
            repaired.isNotNull(), F.concat(F.lit("Decimal comma in weight '"), F.col("weight"), F.lit("' repaired")),
        ).otherwise(F.concat(F.lit("Weight '"), F.col("weight"), F.lit("' has a comma but is not a plain number"))),
        action=F.when(repaired.isNotNull(), F.lit(AUTO_FIXED)).otherwise(F.lit(FLAGGED)),
        suggested_value=repaired,
        extras={"suggested_value": repaired},
    )


def negative_checks(sheet: str, record_key: str, fields: tuple[str, ...], parsed: dict[str, Column] | None = None,
                    batch_key: str | None = None) -> list[RowCheck]:
    """R2: one check per field; a value below zero is reported. Zero, null,
    NaN and unparseable values pass."""
    parsed = parsed or {}
    checks = []
    for name in fields:
        value = parsed.get(name, F.col(name))
        checks.append(RowCheck(
            "R2", sheet, name, record_key, batch_key=batch_key,
            condition=F.coalesce(value < 0, F.lit(False)),
            original_value=value.cast("string"),
            description=F.concat(F.lit(f"{name} is negative: "), two_decimals(value)),
            extras={"value": value.cast("double")},
            measured=value,
        ))
    return checks


def bag_negative_checks(weight: Column | None = None) -> list[RowCheck]:
    w = number("weight") if weight is None else weight
    return negative_checks(BAGS, "bag_id", ("weight", "co2e_persistent", "co2e_100", "spc"), {"weight": w},
                           batch_key="production_id")


def batch_negative_checks() -> list[RowCheck]:
    return negative_checks(BATCHES, "activity_id", ("co2e_persistent", "co2e_100", "spc"), batch_key="activity_id")


def missing_weight_check() -> RowCheck:
    """R3 on bags: the raw weight text is blank."""
    return RowCheck(
        "R3", BAGS, "weight", "bag_id", batch_key="production_id",
        condition=is_blank("weight"),
        original_value=F.lit(""),
        description=F.lit("Bag weight is missing"),
    )


def missing_carbon_check() -> RowCheck:
    """R3 on batches: carbon content is null or NaN."""
    return RowCheck(
        "R3", BATCHES, "carbon_content_pct", "activity_id", batch_key="activity_id",
        condition=F.col("carbon_content_pct").isNull() | F.isnan("carbon_content_pct"),
        original_value=F.lit(""),
        description=F.lit("Carbon content is missing"),
    )


def future_timestamp_check(sheet: str, record_key: str, as_of, batch_key: str | None = None) -> RowCheck:
    """R5a: the submission day lies after ``as_of``; a null passes."""
    return RowCheck(
        "R5a", sheet, "Timestamp", record_key, batch_key=batch_key,
        condition=F.coalesce(day_of("Timestamp") > F.lit(as_of), F.lit(False)),
        original_value=F.date_format("Timestamp", "yyyy-MM-dd HH:mm:ss"),
        description=F.lit(f"Submitted after {as_of.isoformat()}"),
    )


def future_event_check(as_of) -> RowCheck:
    """R5b: the application date lies after ``as_of``."""
    return RowCheck(
        "R5b", APPLICATIONS, "application_date", "activity_id",
        condition=F.coalesce(F.col("application_date") > F.lit(as_of), F.lit(False)),
        original_value=_text("application_date"),
        description=F.lit(f"Application dated after {as_of.isoformat()}"),
    )


def date_gap_check(max_days: int) -> RowCheck:
    """R5c: the event is more than ``max_days`` after the submission day.
    One-sided; a null on either side passes."""
    gap = F.datediff(F.col("application_date"), day_of("Timestamp"))
    return RowCheck(
        "R5c", APPLICATIONS, "application_date", "activity_id",
        condition=F.coalesce(gap > F.lit(max_days), F.lit(False)),
        original_value=_text("application_date"),
        description=F.concat(F.lit("Applied "), gap.cast("string"), F.lit(f" days after submission (limit {max_days})")),
        extras={"gap_days": gap.cast("int")},
    )


def allowed_values_check(allowed: tuple[str, ...]) -> RowCheck:
    """R6: the application type is not exactly one of ``allowed``; a null
    type is invalid."""
    return RowCheck(
        "R6", APPLICATIONS, "application_type", "activity_id",
        condition=~F.coalesce(F.col("application_type").isin(*allowed), F.lit(False)),
        original_value=F.col("application_type"),
        description=F.lit("Application type is not one of the allowed values"),
    )


# ------------------------------------------------------ keyed bag statistics

def bag_key_stats(bags: DataFrame, applied: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per non-blank bag id of either table: how many produced rows
    carry it, the first of them, the last parseable weight (largest
    ``sheet_row`` whose weight parses) and how many distinct applications it
    appears under.

    This single aggregate serves the duplicate, orphan, weight and owner
    rules. Write it before joining to it: then it is computed once, and
    Spark can split the joins where one bag id holds very many rows.
    """
    produced = bags.where(not_blank("bag_id")).select(
        "bag_id", F.col("sheet_row").alias("_row"), (number("weight") if weight is None else weight).alias("_w"), F.lit(None).cast("int").alias("_owner"))
    owners = distinct_pairs(applied, "bag_id", "application_id").select(
        "bag_id", F.lit(None).cast("bigint").alias("_row"), F.lit(None).cast("double").alias("_w"), F.lit(1).alias("_owner"))
    return (
        produced.unionByName(owners)
        .groupBy("bag_id")
        .agg(
            F.count("_row").alias("_bag_rows"),
            F.min("_row").alias("_first_row"),
            F.max_by("_w", F.when(F.col("_w").isNotNull(), F.col("_row"))).alias("_ref_weight"),
            F.count("_owner").alias("_owners"),
        )
    )


def repeated_bags(bags: DataFrame) -> DataFrame:
    """Bag ids that two or more rows carry, with how many and the first."""
    counts = bags.where(not_blank("bag_id")).groupBy("bag_id").agg(F.count(F.lit(1)).alias("_bag_rows"), F.min("sheet_row").alias("_first_row"))
    return counts.where(F.col("_bag_rows") >= 2)


def unique_key_check(duplicates: str) -> RowCheck:
    """R4 over bag rows joined to their id's statistics: the id occurs in two
    or more rows. Every copy is reported, the first one included; with
    ``keep_first`` that one stays in the cleaned table."""
    rows = F.col("_bag_rows")
    return RowCheck(
        "R4", BAGS, "bag_id", "bag_id", batch_key="production_id",
        condition=rows >= 2,
        original_value=F.col("bag_id"),
        description=F.concat(F.lit("Bag id appears in "), rows.cast("string"), F.lit(" rows")),
        extras={"copies": rows.cast("bigint")},
        removes=F.col("sheet_row") != F.col("_first_row") if duplicates == KEEP_FIRST else F.lit(True),
    )


def reference_weights(bags: DataFrame) -> DataFrame:
    """The last parseable weight of each non-blank bag id that has one."""
    weights = bags.where(not_blank("bag_id")).select("bag_id", "sheet_row", number("weight").alias("_w")).where(F.col("_w").isNotNull())
    return weights.groupBy("bag_id").agg(F.max_by("_w", "sheet_row").alias("_ref_weight"))


def shared_owner_counts(applied: DataFrame) -> DataFrame:
    """Bags seen under two or more distinct non-blank application ids, with
    how many. Counting the deduplicated (bag, application) pairs is a
    partial aggregate, so no list is ever built."""
    pairs = distinct_pairs(applied, "bag_id", "application_id")
    return pairs.groupBy("bag_id").agg(F.count(F.lit(1)).alias("_owners")).where(F.col("_owners") >= 2)


def shared_owner_lists(applied: DataFrame) -> DataFrame:
    """As :func:`shared_owner_counts`, plus the ids in ascending order, for
    the rule's own report. Lists are built only for the shared bags."""
    pairs = distinct_pairs(applied, "bag_id", "application_id")
    many = shared_owner_counts(applied)
    return (
        pairs.join(many.select("bag_id"), "bag_id", "left_semi")
        .groupBy("bag_id")
        .agg(F.sort_array(F.collect_list("application_id")).alias("_application_ids"))
        .withColumn("_owners", F.size("_application_ids").cast("bigint"))
    )


def orphan_check() -> RowCheck:
    """R7 over applied bags joined to their id's statistics: no produced bag
    has the id."""
    return RowCheck(
        "R7", APPLIED_BAGS, "bag_id", "bag_id",
        condition=F.coalesce("_bag_rows", F.lit(0)) == 0,
        original_value=F.col("bag_id"),
        description=F.lit("Applied bag was never produced"),
    )


def relative_difference(value, reference) -> Column:
    """How far a value is off its reference, as a share of the reference with its
    sign; null if that is zero."""
    value, reference = as_col(value), as_col(reference)
    return F.when(reference != 0, F.abs(value - reference) / reference)


def relative_difference_check(tolerance: float) -> RowCheck:
    """R8 over applied bags joined to their id's statistics: the applied weight
    differs from the produced one by more than ``tolerance`` (relative, in doubles).
    The divisor keeps its sign, so a negative produced weight never fires;
    a zero one is skipped."""
    ref = F.col("_ref_weight")
    rel = relative_difference("bag_weight", ref)
    return RowCheck(
        "R8", APPLIED_BAGS, "bag_weight", "bag_id",
        condition=F.coalesce(F.col("bag_weight").isNotNull() & (rel > F.lit(tolerance)), F.lit(False)),
        original_value=_text("bag_weight"),
        description=F.concat(F.lit("bag_weight is "), two_decimals("bag_weight"), F.lit(" kg, the produced weight "), two_decimals(ref),
                             F.lit(" kg: a difference of "), two_decimals(F.col("bag_weight") - ref), F.lit(f" kg (limit {tolerance * 100:g}%)")),
        extras={"reference_weight": ref.cast("double"), "relative_difference": rel.cast("double")},
        measured=F.col("bag_weight"),
        expected=ref,
    )


def single_owner_check() -> RowCheck:
    """R10 over applied bags joined to their id's statistics: the bag appears
    under two or more distinct applications."""
    return RowCheck(
        "R10", APPLIED_BAGS, "bag_id / application_id", "bag_id",
        condition=F.coalesce("_owners", F.lit(0)) >= 2,
        original_value=F.col("bag_id"),
        description=F.concat(F.lit("Bag is used by "), F.col("_owners").cast("string"), F.lit(" applications")),
        extras={"application_ids": F.col("_application_ids")},
    )


def batch_sums(bags: DataFrame, weight: Column | None = None) -> DataFrame:
    """The exact (6-decimal) total of the parseable bag weights under each
    batch id. Totals of parts of the bags can be added up."""
    w = number("weight") if weight is None else weight
    return (
        bags.where(not_blank("bag_id") & not_blank("production_id"))
        .select(F.col("production_id").alias("activity_id"), w.alias("_w"))
        .where(F.col("_w").isNotNull())
        .groupBy("activity_id")
        .agg(F.try_sum(exact_decimal("_w")).alias("_bag_total"), beyond_decimal("_w").alias("_bag_beyond"))
    )


def batch_sum_enriched(batches: DataFrame, bags: DataFrame, weight: Column | None = None) -> DataFrame:
    """Batch rows whose id matches some counted bag's ``production_id``, next
    to the total of those bags' weights."""
    return batches.where(not_blank("activity_id")).join(batch_sums(bags, weight), "activity_id", "inner")


def sum_reconciliation_check(tolerance: str) -> RowCheck:
    """R9: the declared amount differs from the bag total by more than
    ``tolerance`` kg, compared exactly in 6-decimal arithmetic. Filed under
    the bag table, at the batch row."""
    total = F.coalesce(F.col("_bag_total").cast("double"), F.lit(0.0)) + F.coalesce("_bag_beyond", F.lit(0.0))
    declared = F.col("biochar_amount_kg")
    exact = F.when(F.col("_bag_beyond").isNull(), F.col("_bag_total").cast("decimal(38,2)").cast("string"))
    return RowCheck(
        "R9", BAGS, "biochar_amount_kg vs sum(bag weights)", "activity_id", batch_key="activity_id",
        condition=declared.isNotNull() & ~F.isnan(declared) & differ("_bag_total", "_bag_beyond", declared, tolerance),
        original_value=F.concat(F.lit("bags_sum="), F.coalesce(exact, two_decimals(total))),
        description=F.concat(F.lit("biochar_amount_kg vs sum(bag weights): "), two_decimals(declared), F.lit(" kg declared, "), two_decimals(total),
                             F.lit(" kg in bags, a difference of "), two_decimals(total - declared), F.lit(f" kg (limit {tolerance} kg)")),
        extras={"bag_total": total, "declared": declared},
        measured=total,
        expected=declared,
    )


# ------------------------------------------------------------ one rule each

def rule_comma_decimal(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return comma_decimal_check().findings(t[BAGS])


def rule_non_negative(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    bags = t[BAGS].withColumn("_w", number("weight"))
    return split_findings(bags, bag_negative_checks(F.col("_w"))).unionByName(split_findings(t[BATCHES], batch_negative_checks()))


def rule_required(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return missing_weight_check().findings(t[BAGS]).unionByName(missing_carbon_check().findings(t[BATCHES]))


def rule_unique_key(t: dict[str, DataFrame], cfg: RuleConfig, repeated: DataFrame | None = None) -> DataFrame:
    repeated = repeated_bags(t[BAGS]) if repeated is None else repeated
    return unique_key_check(cfg.duplicates).findings(t[BAGS].join(repeated, "bag_id"))


def rule_future_timestamp(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return _union([
        future_timestamp_check(name, key, cfg.as_of).findings(t[name])
        for name, key in ((BATCHES, "activity_id"), (BAGS, "bag_id"), (APPLICATIONS, "activity_id"), (APPLIED_BAGS, "bag_id"))
    ])


def rule_future_event_date(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return future_event_check(cfg.as_of).findings(t[APPLICATIONS])


def rule_date_gap(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return date_gap_check(cfg.max_gap_days).findings(t[APPLICATIONS])


def rule_allowed_values(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return allowed_values_check(cfg.allowed_types).findings(t[APPLICATIONS])


def rule_foreign_key(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    produced = t[BAGS].where(not_blank("bag_id")).select("bag_id")
    applied = t[APPLIED_BAGS].where(not_blank("bag_id")).join(produced, "bag_id", "left_anti")
    return orphan_check().findings(applied.withColumn("_bag_rows", F.lit(None).cast("bigint")))


def rule_relative_difference(t: dict[str, DataFrame], cfg: RuleConfig, weights: DataFrame | None = None) -> DataFrame:
    return relative_difference_check(cfg.weight_tolerance).findings(_weighed_twice(t, weights))


def _weighed_twice(t: dict[str, DataFrame], weights: DataFrame | None) -> DataFrame:
    """Applied bags with a weight, next to the produced one."""
    weights = reference_weights(t[BAGS]) if weights is None else weights
    return t[APPLIED_BAGS].where(not_blank("bag_id") & F.col("bag_weight").isNotNull()).join(weights, "bag_id")


def rule_sum_reconciliation(t: dict[str, DataFrame], cfg: RuleConfig) -> DataFrame:
    return sum_reconciliation_check(cfg.sum_tolerance).findings(batch_sum_enriched(t[BATCHES], t[BAGS]))


def rule_single_owner(t: dict[str, DataFrame], cfg: RuleConfig, shared: DataFrame | None = None) -> DataFrame:
    shared = shared_owner_lists(t[APPLIED_BAGS]) if shared is None else shared
    return single_owner_check().findings(t[APPLIED_BAGS].where(not_blank("bag_id")).join(shared, "bag_id"))


def measured_findings(t: dict[str, DataFrame], cfg: RuleConfig, weights: DataFrame | None = None) -> DataFrame:
    """The findings of the rules that compare numbers (R2, R8, R9), each with
    the measured and the expected value, their difference and who entered
    the row. ``weights`` is :func:`reference_weights`, best written beforehand."""
    bags = t[BAGS].withColumn("_w", number("weight"))
    parts = [c.measurements(bags) for c in bag_negative_checks(F.col("_w"))]
    parts += [c.measurements(t[BATCHES]) for c in batch_negative_checks()]
    parts.append(relative_difference_check(cfg.weight_tolerance).measurements(_weighed_twice(t, weights)))
    parts.append(sum_reconciliation_check(cfg.sum_tolerance).measurements(batch_sum_enriched(t[BATCHES], t[BAGS])))
    return _union(parts)


RULES = {
    "R1": rule_comma_decimal,
    "R2": rule_non_negative,
    "R3": rule_required,
    "R4": rule_unique_key,
    "R5a": rule_future_timestamp,
    "R5b": rule_future_event_date,
    "R5c": rule_date_gap,
    "R6": rule_allowed_values,
    "R7": rule_foreign_key,
    "R8": rule_relative_difference,
    "R9": rule_sum_reconciliation,
    "R10": rule_single_owner,
}

#: What some rules join rows to by bag id. Written beforehand and given to the
#: rule, it lets Spark split the join where one id holds very many rows.
BAG_STATISTICS = {
    "R4": lambda t: repeated_bags(t[BAGS]),
    "R8": lambda t: reference_weights(t[BAGS]),
    "R10": lambda t: shared_owner_lists(t[APPLIED_BAGS]),
}


# ------------------------------------------------------------ all together

def batch_checks(cfg: RuleConfig) -> list[RowCheck]:
    """Every check that can flag a batch row by itself."""
    return [*batch_negative_checks(), missing_carbon_check(), future_timestamp_check(BATCHES, "activity_id", cfg.as_of, "activity_id")]


def row_findings(t: dict[str, DataFrame], cfg: RuleConfig) -> list[DataFrame]:
    """Findings of the rules that judge each row by itself, with one scan for
    each table. Bags have their parsed weight as ``_w``."""
    w = F.col("_w")
    return [
        fused_findings(t[BAGS], [comma_decimal_check(w), *bag_negative_checks(w), missing_weight_check(),
                                 future_timestamp_check(BAGS, "bag_id", cfg.as_of, "production_id")]),
        fused_findings(t[BATCHES], batch_checks(cfg)),
        fused_findings(t[APPLICATIONS], [future_timestamp_check(APPLICATIONS, "activity_id", cfg.as_of),
                                         future_event_check(cfg.as_of), date_gap_check(cfg.max_gap_days),
                                         allowed_values_check(cfg.allowed_types)]),
        fused_findings(t[APPLIED_BAGS], [future_timestamp_check(APPLIED_BAGS, "bag_id", cfg.as_of)]),
    ]


def keyed_findings(bags: DataFrame, applied: DataFrame, stats: DataFrame, summed: DataFrame, cfg: RuleConfig) -> list[DataFrame]:
    """Findings of the rules that compare rows: bag rows and applied bags by the
    statistics of their bag id, and batches by the total of their bags
    (``summed``, see :func:`batch_sum_enriched`)."""
    repeated = stats.where(F.col("_bag_rows") >= 2).select("bag_id", "_bag_rows", "_first_row")
    return [
        fused_findings(bags.join(repeated, "bag_id"), [unique_key_check(cfg.duplicates)]),
        fused_findings(applied.where(not_blank("bag_id")).join(stats, "bag_id", "left"),
                       [orphan_check(), relative_difference_check(cfg.weight_tolerance), single_owner_check()]),
        fused_findings(summed, [sum_reconciliation_check(cfg.sum_tolerance)]),
    ]


def all_findings(t: dict[str, DataFrame], cfg: RuleConfig, stats: DataFrame | None = None) -> DataFrame:
    """Every finding of every rule, in the combined shape
    (:data:`FINDING_COLUMNS`), nothing merged or dropped.

    ``stats`` is :func:`bag_key_stats` of the same tables, best written
    beforehand: bag rows and applied bags are each joined to it once. The rest
    is one fused scan per table for the row-local rules and one aggregate of
    bags by ``production_id``.
    """
    # Parse each bag weight once, in its own projection, and let every check
    # read the parsed column.
    parsed, w = t[BAGS].withColumn("_w", number("weight")), F.col("_w")
    stats = bag_key_stats(parsed, t[APPLIED_BAGS], w) if stats is None else stats
    summed = batch_sum_enriched(t[BATCHES], parsed, w)
    return _union([*row_findings(t | {BAGS: parsed}, cfg), *keyed_findings(t[BAGS], t[APPLIED_BAGS], stats, summed, cfg)])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
