"""Proposals for ids that point to nothing.

A mistyped id is looked up by what is left of it when one character is
dropped: two ids that are one edit apart share such a remainder, or one is a
remainder of the other. So each id is compared only with those that share one,
however many there are in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.functions.values import not_blank, trim_spaces
from recordsieve.operators.joins import likely_matches
from recordsieve.presets.biochar import APPLICATIONS, APPLIED_BAGS, BAGS, BATCHES
from recordsieve.sources.workspace import stored

#: Child table and column, parent table and column.
LINKS = (
    (BAGS, "production_id", BATCHES, "activity_id"),
    (APPLIED_BAGS, "bag_id", BAGS, "bag_id"),
    (APPLIED_BAGS, "application_id", APPLICATIONS, "activity_id"),
)


def plain_id(col) -> Column:
    """An id without outer spaces and tabs, A to Z in lower case."""
    return F.translate(trim_spaces(col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _remainders(ids: DataFrame, plain: str) -> DataFrame:
    """Each id with the hash of its plain form and of all that it gives when one
    character is dropped, as ``_form``. Of equal neighbours only the last is
    dropped, so that no form comes twice."""
    text, at = F.col(plain), F.col("_at")
    letter = lambda position: F.substring(text, position, F.lit(1))
    places = ids.select("*", F.explode(F.sequence(F.lit(0), F.char_length(text))).alias("_at"))
    places = places.where((at == 0) | (letter(at) != letter(at + 1)))
    form = F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))
    return places.withColumn("_form", F.xxhash64(form)).drop("_at")


def propose_ids(children: DataFrame, child: str, parents: DataFrame, parent: str) -> DataFrame:
    """For each distinct id of ``child`` that no row has as ``parent``, the parent
    ids that differ from it in case and outer spaces only, or if there are none,
    in one character more, less or changed: ``broken_id``, ``proposal``,
    ``distance`` and the number of ``child_rows``. Blank ids are ignored.

    Parent ids are many and broken ones few, so the parents' forms are held
    against those of the broken ids before any are moved."""
    known = stored(parents.where(not_blank(parent)).select(F.col(parent).alias("proposal")).distinct(), "known-ids")
    used = children.where(not_blank(child)).groupBy(F.col(child).alias("broken_id")).agg(F.count("*").alias("child_rows"))
    broken = stored(used.join(known, F.col("broken_id") == F.col("proposal"), "left_anti"), "broken-ids")
    known = known.withColumn("_plain", plain_id("proposal"))
    mine = broken.select("broken_id", plain_id("broken_id").alias("plain"))

    alike = likely_matches(known.withColumn("_form", F.xxhash64("_plain")), "_form", mine.select(F.xxhash64("plain")))
    same = stored(mine.join(alike, F.col("plain") == F.col("_plain")).select("broken_id", "proposal"), "same-ids")

    forms = stored(_remainders(mine.join(same, "broken_id", "left_anti"), "plain"), "broken-id-forms")
    theirs = likely_matches(_remainders(known, "_plain"), "_form", forms.select("_form"))
    near = forms.join(theirs, "_form").where(F.levenshtein("plain", "_plain") == 1).select("broken_id", "proposal")

    found = same.withColumn("distance", F.lit(0)).unionByName(near.withColumn("distance", F.lit(1)))
    found = found.repartition("broken_id").distinct()
    return broken.join(found, "broken_id", "left").select("broken_id", "proposal", "distance", "child_rows")


def repair_links(t: dict[str, DataFrame]) -> DataFrame:
    """Proposals for the broken ids of every link between the source tables."""
    found = [propose_ids(t[a], child, t[b], parent).select(F.lit(f"{a}.{child}").alias("link"), "*") for a, child, b, parent in LINKS]
    return found[0].unionByName(found[1]).unionByName(found[2])
