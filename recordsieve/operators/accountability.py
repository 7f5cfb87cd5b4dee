"""What the records can be held to: CO2e that may be claimed, data quality over
time, the way of each bag, and what changed when a record was entered again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.functions.values import double_missing, not_blank, two_digit_year_date
from recordsieve.operators.joins import likely_matches
from recordsieve.operators.routing import removed_row_keys
from recordsieve.operators.rules import batch_checks
from recordsieve.presets.biochar import APPLIED_BAGS, BAGS, BATCHES, SOURCE_TABLES, RuleConfig
from recordsieve.sources.workspace import stored

#: Rows of one record are put in order in blocks of so many sheet rows.
BLOCK = 1_000_000


def co2e_claims(batches: DataFrame, cfg: RuleConfig) -> DataFrame:
    """Per production month, the persistent CO2e of batches whose latest row
    passes validation, and that of the others.

    A batch is its row with the largest ``sheet_row``, so that nothing is
    claimed twice; rows without an id are left out. A value that is null, NaN
    or negative is unknown: it is counted and adds nothing. All rules that can
    flag a batch look at its row alone, so no findings are joined."""
    flagged = reduce(Column.__or__, (check.condition for check in batch_checks(cfg)))
    value = F.col("co2e_persistent")
    unknown = double_missing(value) | (value < 0)
    latest = F.struct(
        (~flagged).alias("claimable"),
        F.when(~unknown, value).alias("co2e"),
        double_missing("carbon_content_pct").alias("no_carbon"),
    )
    rows = batches.where(not_blank("activity_id")).groupBy("activity_id").agg(F.max_by(latest, "sheet_row").alias("b"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("b.co2e"))), F.lit(0.0))

    return rows.groupBy(F.trunc(two_digit_year_date("activity_id"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("batches"),
        total(F.col("b.claimable")).alias("claimable_co2e"),
        total(~F.col("b.claimable")).alias("withheld_co2e"),
        total(~F.col("b.claimable") & F.col("b.no_carbon")).alias("missing_carbon_co2e"),
        F.count(F.when(F.col("b.co2e").isNull(), 1)).alias("unknown_co2e"),
    )


def quality_scores(t: dict[str, DataFrame], findings: DataFrame) -> DataFrame:
    """The share of rows that validation keeps, from 0 to 100: per production
    batch, over its own rows, its bags and their applications, and per month
    of submission, over all rows."""
    batch = {BATCHES: "activity_id", BAGS: "production_id", APPLIED_BAGS: "production_id"}
    rows = reduce(DataFrame.unionByName, (
        t[n].select(
            F.lit(n).alias("sheet"), "sheet_row",
            F.when(not_blank(batch[n]), F.col(batch[n])).alias("_batch") if n in batch else F.lit(None).cast("string").alias("_batch"),
            F.coalesce(F.date_format("Timestamp", "yyyy-MM"), F.lit("unknown")).alias("_month"),
        ) for n in SOURCE_TABLES))
    removed = removed_row_keys(findings).withColumn("_removed", F.lit(1))
    levels = F.array(*(F.struct(F.lit(level).alias("level"), F.col(f"_{level}").alias("name")) for level in ("batch", "month")))
    counts = (
        rows.join(removed, ["sheet", "sheet_row"], "left")
        .select(F.explode(levels).alias("_of"), "_removed", (F.col("sheet") == BATCHES).alias("_known"))
        .where("_of.name is not null")
        .groupBy("_of.level", "_of.name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_removed").isNull(), 1)).alias("clean_rows"), F.max("_known").alias("_known"))
    )
    # A batch id that only bags carry is no batch.
    return counts.where((F.col("level") == "month") | F.col("_known")).select(
        "level", "name", "rows", "clean_rows", (F.lit(100.0) * F.col("clean_rows") / F.col("rows")).alias("score"))


def bag_chains(t: dict[str, DataFrame]) -> DataFrame:
    """Each bag id with the distinct batches it was produced in and the
    distinct applications it was used in. Repeated rows are dropped first, so
    only what is listed is brought together."""
    none = F.lit(None).cast("string")

    def side(df: DataFrame, owner: str, made: bool) -> DataFrame:
        name = F.when(not_blank(owner), F.col(owner))
        return df.where(not_blank("bag_id")).select(
            "bag_id", (name if made else none).alias("batch"), (none if made else name).alias("application"), F.lit(made).alias("made"))

    links = side(t[BAGS], "production_id", True).unionByName(side(t[APPLIED_BAGS], "application_id", False)).distinct()
    return links.groupBy("bag_id").agg(
        F.sort_array(F.collect_list("batch")).alias("batch_ids"),
        F.sort_array(F.collect_list("application")).alias("application_ids"),
        F.max("made").alias("produced"),
        F.max(~F.col("made")).alias("applied"),
    )


def bag_custody(chains: DataFrame, batch_ids: DataFrame, application_ids: DataFrame) -> DataFrame:
    """Where each bag of :func:`bag_chains` stands: ``never produced``, ``in
    stock``, ``several applications``, ``broken`` (a link is missing, unclear
    or leads to no record) or ``traced``.

    The other two tables hold the known batch and application ids, each once.
    Hand over written tables, as they are read several times. Most owners are on
    record, and one can have very many bags, so bags are looked up by the few
    owners that are not: the others stay where they are read."""
    batch, application = (F.when((F.size("batch_ids") == 1) & (F.size("application_ids") == 1), F.get(c, F.lit(0))) for c in ("batch_ids", "application_ids"))
    rows = chains.withColumn("_batch", batch).withColumn("_application", application).withColumn("_bag", F.xxhash64("bag_id"))

    def without_record(owner: str, ids: DataFrame) -> DataFrame:
        named = rows.where(F.col(owner).isNotNull())
        unknown = stored(named.select(owner).distinct().join(ids.toDF(owner), owner, "left_anti"), "unknown-owners")
        likely = likely_matches(named.withColumn("_owner", F.xxhash64(owner)), "_owner", unknown.select(F.xxhash64(owner)))
        return likely.join(unknown, owner, "left_semi").select("bag_id")

    loose = stored(without_record("_batch", batch_ids).unionByName(without_record("_application", application_ids)).distinct(), "loose-bags")
    hashes = loose.select(F.xxhash64("bag_id"))
    looked_up = likely_matches(rows, "_bag", hashes).join(loose.withColumn("_loose", F.lit(True)), "bag_id", "left")
    rows = looked_up.unionByName(likely_matches(rows, "_bag", hashes, "left_anti").withColumn("_loose", F.lit(None).cast("boolean")))
    status = (
        F.when(~F.col("produced"), "never produced")
        .when(~F.col("applied"), "in stock")
        .when(F.size("application_ids") >= 2, "several applications")
        .when(F.col("_batch").isNull() | F.col("_loose"), "broken")
        .otherwise("traced")
    )
    return rows.select("bag_id", "batch_ids", "application_ids", status.alias("status"))


def previous_rows(df: DataFrame, key: str, order: str = "sheet_row", block: int = BLOCK) -> DataFrame:
    """``order`` of each row whose non-blank ``key`` an earlier row has, and
    ``previous``, that of the latest such row.

    Rows of one key are sorted in blocks, and each block is told where the one
    before it ended, so that no task has to sort all rows of a frequent key."""
    rows = df.where(not_blank(key)).select(F.col(key).alias("_key"), order, F.floor(F.col(order) / block).alias("_block"))
    inside = rows.withColumn("_inside", F.lag(order).over(Window.partitionBy("_key", "_block").orderBy(order)))
    ends = rows.groupBy("_key", "_block").agg(F.max(order).alias("_end"))
    ends = ends.select("_key", "_block", F.lag("_end").over(Window.partitionBy("_key").orderBy("_block")).alias("_before"))
    found = inside.join(ends.where("_before is not null"), ["_key", "_block"], "left")
    return found.select(order, F.coalesce("_inside", "_before").alias("previous")).where("previous is not null")


def reentry_changes(df: DataFrame, sheet: str, key: str, order: str = "sheet_row") -> DataFrame:
    """What differs between each row of a record and the row before it that has
    the same id: one row for each changed column, with both values as text.
    Numbers are compared by value, text by character, null equals only null.
    Rows that were entered once are dropped before whole rows are moved."""
    columns = [c for c in df.columns if c not in (order, key)]
    pairs = stored(previous_rows(df, key, order), "previous-rows")
    compared = pairs.select(F.explode(F.array(F.xxhash64(order), F.xxhash64("previous"))))
    rows = likely_matches(df.withColumn("_row", F.xxhash64(order)), "_row", compared)
    now = rows.select(order, F.col(key).alias("_id"), F.struct(*columns).alias("_new")).join(pairs, order)
    before = rows.select(F.col(order).alias("previous"), F.struct(*columns).alias("_old"))

    def change(name: str) -> Column:
        old, new = F.col(f"_old.{name}"), F.col(f"_new.{name}")
        values = F.struct(F.lit(name).alias("name"), old.cast("string").alias("old"), new.cast("string").alias("new"))
        return F.when(~old.eqNullSafe(new), values)

    changes = now.join(before, "previous").select(order, "_id", "previous", F.explode(F.array(*map(change, columns))).alias("_change"))
    return changes.where("_change is not null").select(
        F.lit(sheet).alias("sheet"), F.col("_id").alias("record_id"), F.col(order).alias("sheet_row"), F.col("previous").alias("previous_sheet_row"),
        F.col("_change.name").alias("column_name"), F.col("_change.old").alias("old_value"), F.col("_change.new").alias("new_value"))
