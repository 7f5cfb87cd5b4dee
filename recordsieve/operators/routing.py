"""Routing source rows by their findings: clean rows go on, the others are
quarantined for review.

Removal is decided by findings that need review, from every rule except the
report-only ones. All joins here are on ``sheet_row`` (unique per table, so
evenly hashed) or on a non-blank record id; blank ids never enter a
shuffle join, so the null key cannot pile up on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.values import is_blank, not_blank, number
from recordsieve.operators.rules import RULE_ORDER
from recordsieve.presets.biochar import BAGS, SOURCE_TABLES, SPECS

CLEANING_NOTE = "Passed validation"
RELEASED_NOTE = "Findings approved by a reviewer"
REPAIRED_NOTE = "Passed validation; weight comma repaired"


def source_rows(t: dict[str, DataFrame], extra: tuple[str, ...] = ()) -> DataFrame:
    """One narrow row per source row of the four tables: ``sheet``,
    ``sheet_row``, ``record_key`` (the table's record id as stored) and
    ``weight`` (the parsed bag weight; null for the other tables) and
    ``repaired`` (the weight parsed only after its decimal comma was
    turned into a point), plus any ``extra`` columns the tables share."""
    parts = []
    for name in SOURCE_TABLES:
        df = t[name]
        weight = number("weight") if name == BAGS else F.lit(None).cast("double")
        # A kept bag row whose weight had a decimal comma was repaired.
        repaired = F.col("weight").contains(",") & weight.isNotNull() if name == BAGS else F.lit(False)
        parts.append(df.select(
            F.lit(name).alias("sheet"),
            F.col("sheet_row").cast("bigint").alias("sheet_row"),
            F.col(SPECS[name].record_key).alias("record_key"),
            weight.alias("weight"),
            F.coalesce(repaired, F.lit(False)).alias("repaired"),
            *extra,
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def removing_findings(findings: DataFrame) -> DataFrame:
    """Findings that take their row out of the cleaned tables."""
    return findings.where("removes_row")


def removed_row_keys(findings: DataFrame) -> DataFrame:
    """Distinct (sheet, sheet_row) of rows that routing by row removes."""
    return removing_findings(findings).select("sheet", "sheet_row").distinct()


def route_by_row(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Kept rows of all four tables: ``sheet, sheet_row, weight,
    cleaning_note``. Nothing cascades between tables."""
    kept = source_rows(t).join(removed_row_keys(findings), ["sheet", "sheet_row"], "left_anti")
    note = F.when(F.col("repaired"), F.lit(REPAIRED_NOTE)).otherwise(F.lit(CLEANING_NOTE))
    return kept.select("sheet", "sheet_row", "weight", note.alias("cleaning_note"))


def rejected_rows(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Rows that routing by row removes, with the distinct rules that caused
    it in rule order. At most one entry per rule, so each list is tiny."""
    order = F.create_map(*[x for r, i in RULE_ORDER.items() for x in (F.lit(r), F.lit(i))])
    return (
        removing_findings(findings)
        .select("sheet", "sheet_row", F.struct(order[F.col("rule_id")].alias("o"), F.col("rule_id").alias("r")).alias("_x"))
        .groupBy("sheet", "sheet_row")
        .agg(F.array_sort(F.collect_set("_x")).alias("_xs"))
        .select("sheet", "sheet_row", F.transform("_xs", lambda x: x["r"]).alias("rule_ids"))
    )


def kept_table(df: DataFrame, sheet: str, findings: DataFrame) -> DataFrame:
    """One table's kept rows with all source columns; for bags the weight is
    the parsed (comma-repaired) number. Adds ``_cleaning_note``."""
    removed = removed_row_keys(findings).where(F.col("sheet") == sheet).select("sheet_row")
    return cleaned_rows(df.join(removed, "sheet_row", "left_anti"), df, sheet)


def released_table(df: DataFrame, sheet: str, released: DataFrame) -> DataFrame:
    """One table's rows that a reviewer let back in (``sheet, sheet_row``), in
    the shape of :func:`kept_table`."""
    rows = df.join(released.where(F.col("sheet") == sheet).select("sheet_row"), "sheet_row", "left_semi")
    return cleaned_rows(rows, df, sheet).withColumn("_cleaning_note", F.lit(RELEASED_NOTE))


def cleaned_rows(out: DataFrame, df: DataFrame, sheet: str) -> DataFrame:
    if sheet == BAGS:
        note = F.when(F.col("weight").contains(",") & number("weight").isNotNull(), F.lit(REPAIRED_NOTE))
        out = out.withColumn("_cleaning_note", F.coalesce(note, F.lit(CLEANING_NOTE)))
        out = out.withColumn("weight", number("weight"))
    else:
        out = out.withColumn("_cleaning_note", F.lit(CLEANING_NOTE))
    return out.select(*df.columns, "_cleaning_note")


def quarantined_table(df: DataFrame, sheet: str, findings: DataFrame) -> DataFrame:
    """One table's removed rows with all source columns and the rule ids."""
    rej = rejected_rows({}, findings).where(F.col("sheet") == sheet).select("sheet_row", "rule_ids")
    return df.join(rej, "sheet_row", "inner")


def route_by_record(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """Kept rows when a finding removes every row of its sheet sharing its
    record id. A blank record id removes only the finding's own row."""
    bad = removing_findings(findings)
    by_key = bad.where(not_blank("record_id")).select("sheet", F.col("record_id").alias("record_key")).distinct()
    by_row = bad.where(is_blank("record_id")).select("sheet", "sheet_row").distinct()
    rows = source_rows(t)
    keyed = rows.where(not_blank("record_key")).join(by_key, ["sheet", "record_key"], "left_anti")
    unkeyed = rows.where(is_blank("record_key"))
    return (
        keyed.unionByName(unkeyed)
        .join(by_row, ["sheet", "sheet_row"], "left_anti")
        .select("sheet", "sheet_row", "weight")
    )


def dedup_keep_first(df: DataFrame, key: str = "bag_id", order: str = "sheet_row") -> DataFrame:
    """Keep the earliest row of each non-blank key; blank-key rows all stay.

    The first position per key is a partial aggregate (skew-proof), and rows
    are then matched on their unique position, not on the key, so a key
    with millions of copies is never sorted or held in one task.
    """
    firsts = df.where(not_blank(key)).groupBy(key).agg(F.min(order).alias(order)).select(order)
    return (
        df.where(not_blank(key)).join(firsts, order, "left_semi")
        .unionByName(df.where(is_blank(key)))
        .select(*df.columns)
    )
