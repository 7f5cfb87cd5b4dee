"""Keyed aggregates the relational rules join against.

Each is a plain ``groupBy`` so Spark runs it as a partial aggregate on every
map task and a final aggregate after a shuffle on the key: a key that holds
a third of all rows is still reduced to one row per map task before it is
shuffled. Blank keys are removed *before* the shuffle, so the null/empty key
(the usual hot key in operator-typed data) never reaches one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.values import beyond_decimal, exact_decimal, not_blank, number


def key_counts(df: DataFrame, key: str = "bag_id", count_name: str = "rows") -> DataFrame:
    """Rows per non-blank key, compared exactly as stored."""
    return df.where(not_blank(key)).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def key_set(df: DataFrame, key: str = "bag_id") -> DataFrame:
    """Distinct non-blank keys."""
    return df.where(not_blank(key)).select(key).distinct()


def last_value_by_key(
    df: DataFrame,
    key: str = "bag_id",
    value=None,
    order: str = "sheet_row",
    value_name: str = "weight",
) -> DataFrame:
    """The value of the last row (largest ``order``) per key among rows whose
    value is not null. Unparseable values are dropped first, so they are
    never chosen. ``max_by`` is an ordinary aggregate, so it combines
    map-side like a max."""
    value = number("weight") if value is None else value
    return (
        df.where(not_blank(key))
        .select(F.col(key), F.col(order), value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(order), F.col("_v")), F.col(order)).alias("_last"))
        .select(key, F.col(f"_last.{order}").alias(order), F.col("_last._v").alias(value_name))
    )


def child_sums(
    df: DataFrame,
    parent: str = "production_id",
    key: str = "bag_id",
    value=None,
    total_name: str = "total_weight",
    count_name: str = "bags",
) -> DataFrame:
    """Total of the parseable child values per parent id, repeats and
    negatives included. Each value is rounded to 6 places as an exact
    decimal before summing, so the total does not depend on the order
    partitions are combined in; larger values are added as doubles."""
    value = number("weight") if value is None else value
    return (
        df.where(not_blank(key) & not_blank(parent))
        .select(F.col(parent), value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(parent)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.try_sum(exact_decimal("_v")).alias("_total"),
            beyond_decimal("_v").alias("_beyond"),
        )
        .select(parent, count_name, (F.coalesce(F.col("_total").cast("double"), F.lit(0.0)) + F.coalesce("_beyond", F.lit(0.0))).alias(total_name))
    )


def distinct_pairs(df: DataFrame, key: str, other: str) -> DataFrame:
    """Distinct (key, other) pairs with both sides non-blank.

    Deduplicating on the *pair* spreads even a very hot key over many
    reducers before anything is grouped by the key alone."""
    return df.where(not_blank(key) & not_blank(other)).select(key, other).distinct()


def owners_by_key(
    df: DataFrame,
    key: str = "bag_id",
    owner: str = "application_id",
    list_name: str = "application_ids",
    count_name: str = "owners",
) -> DataFrame:
    """Distinct owners per key, ascending, and how many there are."""
    return (
        distinct_pairs(df, key, owner)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(owner)).alias(list_name))
        .withColumn(count_name, F.size(list_name).cast("bigint"))
    )

