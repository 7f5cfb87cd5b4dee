"""Which bags explain a batch whose bags don't add up to its declared amount.

An explanation is a set of up to three bag rows that closes the gap when it is
left out, or when it is added. Sets are looked up by their sum: two members
are combined, and the third is found by the weight that is then still missing.
That runs over distinct weights, each batch's smallest and largest of which
tell beforehand whether three bags can reach the gap at all. So a batch with
very many bags costs no more than its few distinct weights do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.values import exact_decimal, not_blank, number
from recordsieve.operators.rules import batch_sum_enriched, sum_reconciliation_check
from recordsieve.sources.workspace import stored

LEAVE_OUT, ADD = "leave out", "add"
_KEY = ["batch_id", "change"]


def unbalanced_batches(batches: DataFrame, bags: DataFrame, tolerance: str) -> DataFrame:
    """Batch rows that differ from their bags' total: ``sheet_row``, ``batch_id``,
    ``difference`` (total less declared) and the same as an exact ``gap``, null
    if one of the two is too large for decimals."""
    check = sum_reconciliation_check(tolerance)
    gap = F.when(F.col("_bag_beyond").isNull(), F.col("_bag_total") - exact_decimal("biochar_amount_kg"))
    found = batch_sum_enriched(batches, bags).where(check.condition)
    return found.select("sheet_row", F.col("activity_id").alias("batch_id"), (check.measured - check.expected).alias("difference"), gap.cast("decimal(38,6)").alias("gap"))


def candidate_bags(bags: DataFrame) -> DataFrame:
    """Bag rows that may be left out of a batch (those that count for it), or
    added (others whose id begins with the batch's and a hyphen)."""
    weighed = bags.select("sheet_row", "bag_id", "production_id", exact_decimal(number("weight")).alias("weight")).where("weight is not null")
    counted = weighed.where(not_blank("bag_id") & not_blank("production_id")).select(F.col("production_id").alias("batch_id"), F.lit(LEAVE_OUT).alias("change"), "weight", F.col("sheet_row").alias("bag"))
    parts = F.split("bag_id", "-")
    begins = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "-"))
    named = weighed.where(F.col("bag_id").contains("-")).select("*", F.explode(begins).alias("batch_id")).where(~F.col("batch_id").eqNullSafe(F.col("production_id")))
    return counted.unionByName(named.select("batch_id", F.lit(ADD).alias("change"), "weight", F.col("sheet_row").alias("bag")))


def _weight_sets(targets: DataFrame, weights: DataFrame, width: float) -> DataFrame:
    """Up to three weights, in order, whose sum is between ``low`` and ``high``
    of a target. Zero stands for no bag."""
    a, b, c, low, high = map(F.col, "a b c low high".split())
    pick = lambda name: weights.select(*_KEY, F.col("weight").alias(name))
    # With a <= b <= c, the last one has to be able to make up for the others.
    first = targets.join(pick("a"), _KEY).where((3 * a <= high) & (a + 2 * F.col("most") >= low))
    second = first.join(pick("b"), _KEY).where((b >= a) & (a + 2 * b <= high) & (a + b + F.col("most") >= low))
    near = lambda weight: F.floor(weight.cast("double") / width).cast("double")
    missing = near(low - a - b)
    second = second.withColumn("near", F.explode(F.array(*(missing + step for step in (-1, 0, 1, 2)))))
    third = pick("c").withColumn("near", near(c))
    return second.join(third, [*_KEY, "near"]).where((c >= b) & (a + b + c).between(low, high)).select("target", *_KEY, "a", "b", "c")


def explain_differences(batches: DataFrame, bags: DataFrame, tolerance: str) -> DataFrame:
    """Every explanation of every unbalanced batch row: ``sheet_row``,
    ``batch_id``, ``difference``, ``change`` and the rows ``bag_1`` to ``bag_3``.
    A batch row without one has nulls there, as has one with amounts beyond
    exact decimals.

    Leaving out all bags explains a batch, too, since one without bags is not
    compared."""
    found = stored(unbalanced_batches(batches, bags, tolerance), "unbalanced-batches")
    rows = stored(candidate_bags(bags).join(found.select("batch_id").distinct(), "batch_id", "left_semi"), "candidate-bags")
    zero = F.lit(0).cast("decimal(28,6)")
    reach = rows.where("weight != 0").groupBy(*_KEY).agg(F.least(F.min("weight"), zero).alias("least"), F.greatest(F.max("weight"), zero).alias("most"))
    wanted = F.when(F.col("change") == LEAVE_OUT, F.col("gap")).otherwise(-F.col("gap"))
    slack = F.lit(tolerance).cast("decimal(10,6)")
    targets = found.join(reach, "batch_id").select(F.col("sheet_row").alias("target"), *_KEY, "least", "most", (wanted - slack).alias("low"), (wanted + slack).alias("high"))
    targets = stored(targets.where("3 * least <= high and 3 * most >= low"), "reachable-differences")

    reachable = targets.select(*_KEY).distinct()
    used = rows.where("weight != 0").join(reachable, _KEY, "left_semi")
    used = stored(used.unionByName(reachable.select(*_KEY, zero.alias("weight"), F.lit(None).cast("bigint").alias("bag"))), "weighed-bags")
    sets = _weight_sets(targets, stored(used.select(*_KEY, "weight").distinct(), "distinct-weights"), max(2 * float(tolerance), 1e-6))
    for name in "abc":
        sets = sets.join(used.select(*_KEY, F.col("weight").alias(name), F.col("bag").alias(f"bag_{name}")), [*_KEY, name])
    apart = lambda x, y: (F.col(x) != F.col(y)) | (F.col(x) == 0) | (F.col(f"bag_{x}") < F.col(f"bag_{y}"))
    sets = sets.where(apart("a", "b") & apart("b", "c") & F.coalesce("bag_a", "bag_b", "bag_c").isNotNull())
    members = F.array_sort(F.array("bag_a", "bag_b", "bag_c"))
    closing = sets.select(F.col("target").alias("sheet_row"), "change", *_members(*(F.get(members, F.lit(i)) for i in range(3))))

    # The smallest, the largest and the sum of up to three row numbers tell all of them.
    n, low, high, total = map(F.col, "n low high total".split())
    counted = rows.where(F.col("change") == LEAVE_OUT).groupBy("batch_id").agg(
        F.count("*").alias("n"), F.min("bag").alias("low"), F.max("bag").alias("high"), F.try_sum("bag").alias("total"), F.bool_or(F.col("weight") == 0).alias("weightless"))
    whole = found.join(counted.where((n <= 3) & ~F.col("weightless")), "batch_id")
    middle = F.when(n == 2, high).when(n == 3, total - low - high)
    every = whole.where("gap is not null").select("sheet_row", F.lit(LEAVE_OUT).alias("change"), *_members(low, middle, F.when(n == 3, high)))
    return found.drop("gap").join(closing.unionByName(every).distinct(), "sheet_row", "left")


def _members(*bags: Column) -> list[Column]:
    return [bag.alias(f"bag_{i}") for i, bag in enumerate(bags, 1)]
