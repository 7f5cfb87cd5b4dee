"""A uniform shuffle of documents into shards of exact size.

How many rows of each stored partition go to each shard is drawn first, from
the distribution that such counts have in a uniform shuffle. So every partition
can deal out its own rows at random, without asking the others, and the shards
still come out at their exact sizes. Once there, the rows of each shard are
put in random order again. Every draw follows from a seed and the stored
position of a row, so a task that runs again deals the same way.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import stored
from recordsieve.operators.ranking import global_row_number

SEED = 42
_POSITION_BITS = 33  # of a row's position in Spark's increasing ids
#: Values so many standard deviations off the likeliest are rarer than a random double can tell.
_REACH = 12


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good, for totals
    of any size. Each count's chance follows from its neighbour's by a ratio,
    beginning at the likeliest count."""
    total = good + bad
    least, most = max(0, draws - bad), min(good, draws)
    if least == most:
        return least
    likeliest = min(max((draws + 1) * (good + 1) // (total + 2), least), most)
    reach = int(_REACH * np.sqrt(draws * (good / total) * (bad / total))) + 40
    low, high = max(least, likeliest - reach), min(most, likeliest + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Sizes at most one apart, the larger ones first."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def communication_matrix(partition_sizes: list[int], sizes: list[int], seed: int = SEED) -> np.ndarray:
    """How many rows each partition (row) sends to each shard (column)."""
    rng, left = np.random.default_rng(seed), list(sizes)
    matrix = np.zeros((len(partition_sizes), len(sizes)), dtype=np.int64)
    for partition, rows in enumerate(partition_sizes):
        rest = sum(left)
        for shard, room in enumerate(left):
            rest -= room
            matrix[partition, shard] = sent = hypergeometric(rng, room, rest, rows)
            left[shard] -= sent
            rows -= sent
    return matrix


@lru_cache(maxsize=1)
def _order(partition: int, counts: tuple[int, ...], seed: int) -> np.ndarray:
    """The shards that a partition's rows go to, one after the other."""
    return np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))


def _dealt(row: Column, matrix: dict[int, np.ndarray], seed: int) -> Column:
    """The shard of each row, by its partition's counts in random order."""

    @F.pandas_udf("int")
    def deal(rows: pd.Series) -> pd.Series:
        ids = rows.to_numpy()
        partitions, shards = ids >> _POSITION_BITS, np.empty(len(ids), dtype=np.int32)
        for partition in np.unique(partitions):
            mine = partitions == partition
            shards[mine] = _order(int(partition), tuple(matrix[partition]), seed)[ids[mine] & (1 << _POSITION_BITS) - 1]
        return pd.Series(shards)

    return deal(row)


def shuffle(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``,
    their place in it, counted from 0 without gaps. Shards differ by one row at
    most, and every arrangement is equally likely.

    Each row counts by itself, whatever it holds: repeated rows and nulls are
    dealt like others. Columns of ``docs`` called ``shard`` or ``slot`` are
    replaced. Of an empty table nothing is dealt, and with fewer rows than
    shards the last shards are empty."""
    rows = stored(docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
    # One number for each stored partition, and one for each pair with a shard.
    sizes = sorted(tuple(r) for r in rows.groupBy(F.shiftright("_row", _POSITION_BITS).alias("p")).count().collect())
    targets = shard_sizes(sum(n for _, n in sizes), shards)
    matrix = communication_matrix([n for _, n in sizes], targets, seed)
    shard = _dealt(F.col("_row"), {p: counts for (p, _), counts in zip(sizes, matrix)}, seed)
    # The random order within shards spreads each of them over many tasks.
    order = [F.col("shard"), F.xxhash64(F.lit(seed), "_row"), F.col("_row")]
    placed = global_row_number(rows.withColumn("shard", shard), order, "slot")
    before = F.array(*(F.lit(sum(targets[:s])).cast("long") for s in range(shards)))
    return placed.withColumn("slot", F.col("slot") - 1 - F.get(before, F.col("shard"))).drop("_row")
