"""Credentials in documents, judged by who else has them.

A pattern alone cannot tell a live key from one that every manual prints. So
all candidates are hashed, and each hash is counted over the whole corpus by
distinct repositories and owners. A value that many owners have is a widely
copied example; one that stays with few looks live. Everything here runs as
DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsieve.llm.tables import stored

#: A value that so many distinct owners have is an example.
EXAMPLE_OWNERS = 3
_ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed: pattern,
#: group with the secret, shortest secret.
KINDS = {
    "assign": (_ASSIGNED, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # Long mixed strings, only reported where their owners make them look live.
    "mixed": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")
#: Characters that are redacted at a time.
CHUNK = 16_384


def _matches(text: Column, kind: str) -> Column:
    """All matches of one kind in text order: their number, the characters
    since the match before, their own length and the secret's digest, null if
    that is too short."""
    pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))

    def match(gap: Column, found: Column) -> Column:
        value = F.regexp_extract(found, pattern, group) if group else found
        return F.struct(F.char_length(gap).cast("long").alias("gap"), F.char_length(found).cast("long").alias("length"),
                        F.when(F.char_length(value) >= least, F.sha2(value, 256)).alias("value"))

    numbered = lambda m, i: F.struct(F.lit(list(KINDS).index(kind)).alias("nth"), i.alias("at"), m["gap"].alias("gap"), m["length"].alias("length"), m["value"].alias("value"))
    return F.transform(F.zip_with(between, matches, match), numbered)


def _placed(matches: DataFrame) -> DataFrame:
    """Spans from running sums over the matches of each text, without long mixed
    strings that overlap another kind. Time grows with the number of matches,
    however many one text has."""
    before = Window.partitionBy("text_key", "nth").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).where("value is not null")
    spans = spans.select("text_key", "nth", (F.col("end") - F.col("length")).alias("start"), "end", "value")
    base = F.col("nth") < len(BASE)
    # Of the other kinds' spans, the one that reaches farthest of those that
    # begin earlier, and the first of those that begin later.
    upward = Window.partitionBy("text_key").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    downward = Window.partitionBy("text_key").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached, following = F.max(F.when(base, F.col("end"))).over(upward), F.min(F.when(base, F.col("start"))).over(downward)
    marked = spans.withColumn("reached", reached).withColumn("following", following)
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("following", F.col("end")) >= F.col("end"))
    return marked.where(base | apart).drop("reached", "following")


def find(docs: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """One row for each distinct text with a secret: ``text_key`` (xxhash64 of
    the text) and ``spans``, ordered by place, each with its ``kind``,
    ``start``, ``end``, the number of ``repositories`` and ``owners`` that have
    its value anywhere, and whether it looks ``live``.

    Null texts count as empty; null repositories and owners are one of each.
    Long mixed strings are left out where they overlap a span of another kind
    or are examples."""
    source = F.coalesce(F.col(text), F.lit(""))
    any_kind = reduce(Column.__or__, (source.rlike(KINDS[kind][0]) for kind in KINDS))
    rows = docs.select(source.alias("text"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((repository, "repository"), (owner, "owner"))))
    matches = F.concat(*(_matches(F.col("text"), kind) for kind in KINDS)).alias("matches")
    # The text is hashed before its matches become rows, or it would be hashed for each.
    marked = rows.where(any_kind).select(F.xxhash64("text").alias("text_key"), "repository", "owner", matches)
    marked = marked.select("text_key", "repository", "owner", F.explode("matches").alias("match"))
    marked = stored(marked.select("text_key", "repository", "owner", "match.*"), "secret-candidates")
    # Copies of a text within one repository are combined before any shuffle,
    # and counted values are written, so that a value found everywhere is split.
    owners = marked.where("value is not null").select("value", "repository", "owner").distinct().groupBy("value").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    spans = _placed(marked.select("text_key", "nth", "at", "gap", "length", "value").distinct())
    judged = stored(spans, "secret-spans").join(stored(owners, "secret-owners"), "value").withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("nth") + 1).alias("kind")
    span = F.struct("start", "nth", "end", kind, "repositories", "owners", "live")
    return judged.where((F.col("nth") < len(BASE)) | F.col("live")).groupBy("text_key").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan(docs: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """Add ``spans`` (see :func:`find`) to each document, null if it has none.
    All other columns are kept, but for one called ``spans``."""
    found = stored(find(docs, repository, owner, text).withColumnRenamed("text_key", "_found_key"), "secrets")
    keyed = docs.drop("spans").withColumn("_text_key", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return keyed.join(found, F.col("_text_key") == F.col("_found_key"), "left").drop("_text_key", "_found_key")


def redact(docs: DataFrame, repository: str, owner: str, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every live-looking secret in ``text`` replaced by
    ``mark``. Examples stay, as do documents without secrets."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    # Long texts are taken apart first, as each replacement copies its chunk.
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}+"), F.lit(0))

    def clean(chunk: Column, number: Column) -> Column:
        low = number.cast("long") * CHUNK
        size = F.char_length(chunk)
        here = F.filter("spans", lambda s: s["live"] & (s["end"] > low) & (s["start"] < low + size))

        def step(state: Column, span: Column) -> Column:
            between = F.substring(chunk, (state["at"] - low + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
            after = F.struct(span["end"].alias("at"), F.concat(state["out"], between, F.lit(mark)).alias("out"))
            longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
            return F.when(span["start"] >= state["at"], after).otherwise(longer)

        rest = lambda state: F.concat(state["out"], F.substring(chunk, (state["at"] - low + 1).cast("int"), size))
        return F.aggregate(here, F.struct(low.alias("at"), F.lit("").alias("out")), step, rest)

    live = F.exists("spans", lambda s: s["live"])
    marked = scan(docs, repository, owner)
    return marked.withColumn("text", F.when(live, F.array_join(F.transform(chunks, clean), "")).otherwise(F.col("text"))).select(*names)
