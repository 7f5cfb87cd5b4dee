"""Consistency checks between what operators declare and what the detail
rows show, and detection of resubmitted rows.

Like the relational rules, each reduces the detail table to one row per
key with a partial aggregate before joining, and leaves blank keys out of
every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.values import beyond_decimal, differ, exact_decimal, not_blank


def application_reconciliation(applications: DataFrame, applied: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per application row with a non-blank id: the declared weight and bag
    count beside the applied bags logged under that id (rows and summed
    ``bag_weight``), and whether each side disagrees (weight by more than
    ``tolerance`` kg, compared in exact 6-decimal arithmetic; a missing
    declaration counts as disagreeing when bags were applied)."""
    used = (applied.where(not_blank("application_id"))
            .groupBy(F.col("application_id").alias("activity_id"))
            .agg(F.count(F.lit(1)).alias("applied_bags"), F.try_sum(exact_decimal("bag_weight")).alias("_kg"),
                 beyond_decimal("bag_weight").alias("_beyond")))
    rows = applications.where(not_blank("activity_id")).join(used, "activity_id", "left")
    bags = F.coalesce(F.col("applied_bags"), F.lit(0)).cast("bigint")
    kg = F.coalesce(F.col("_kg"), F.lit(0).cast("decimal(38,6)"))
    total = kg.cast("double") + F.coalesce("_beyond", F.lit(0.0))
    return rows.select(
        "sheet_row", "activity_id",
        F.col("number_of_bags").alias("declared_bags"), bags.alias("applied_bags"),
        F.col("total_weight").alias("declared_kg"), total.alias("applied_kg"),
        F.coalesce(F.col("number_of_bags") != bags, bags > 0).alias("bags_differ"),
        F.coalesce(differ(kg, "_beyond", "total_weight", str(tolerance)), total != 0).alias("weight_differs"),
    )


def declared_bag_count_check(batches: DataFrame, bags: DataFrame) -> DataFrame:
    """Per batch row with a non-blank id: the declared bag count beside the
    bag rows logged under it, and the difference. Only rows where the two
    disagree (or the declaration is missing while bags exist)."""
    counted = (bags.where(not_blank("production_id"))
               .groupBy(F.col("production_id").alias("activity_id"))
               .agg(F.count(F.lit(1)).alias("bag_rows")))
    rows = batches.where(not_blank("activity_id")).join(counted, "activity_id", "left")
    n = F.coalesce(F.col("bag_rows"), F.lit(0)).cast("bigint")
    return (
        rows.select("sheet_row", "activity_id", F.col("number_of_bags").alias("declared_bags"), n.alias("bag_rows"),
                    (n - F.col("number_of_bags")).alias("difference"))
        .where(F.coalesce(F.col("declared_bags") != F.col("bag_rows"), F.col("bag_rows") > 0))
    )


def resubmitted_rows(df: DataFrame, sheet: str, order: str = "sheet_row") -> DataFrame:
    """Rows identical in every column but ``order`` to an earlier row: each
    later copy with the position of the first one and the number of copies.

    Rows are grouped by a SHA-256 digest of their content (typed JSON, nulls
    and NaN kept distinct, timestamps to the microsecond), a partial
    aggregate; only digests seen twice are joined back.
    """
    content = [c for c in df.columns if c != order]
    digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in content]),
                              {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)
    keyed = df.select(F.col(order), digest.alias("_digest"))
    groups = (keyed.groupBy("_digest").agg(F.min(order).alias("original_sheet_row"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    return (
        keyed.join(groups, "_digest", "inner")
        .where(F.col(order) != F.col("original_sheet_row"))
        .select(F.lit(sheet).alias("sheet"), F.col(order).alias("sheet_row"), "original_sheet_row", "copies")
    )
