"""Exact near-duplicate search among embeddings with cover trees.

Unit vectors are dealt into cells around pivots. Two cells can hold a close
pair only if their centres are nearer than both covering radii and the search
distance together; each such pair of cells is one unit of work. There, both
cells get a cover tree, whose nested levels have halving radii, and the trees
are walked together: pairs of nodes too far apart are pruned, pairs that lie
close as a whole are counted as a whole, all others are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.components import connected_components
from recordsieve.llm.tables import stored

#: Vectors of one label in a cell, about; one in so many is a pivot.
CELL = 2048
RADII = (1.0, 0.5, 0.25, 0.125)
_SLICE = 1 << 16
_SLACK = 1e-9


@dataclass
class _Level:
    points: np.ndarray  # the point that is each node's centre
    radius: np.ndarray  # distance from it to the farthest point below
    node: np.ndarray  # node of each point
    weight: np.ndarray  # vectors below
    first: np.ndarray  # range of its children in the next level
    last: np.ndarray


def cover_tree(units: np.ndarray, weights: np.ndarray) -> list[_Level]:
    """Levels from the widest to single points. A level's centres cover all
    points within its radius and are centres of all later levels too."""
    count = len(units)
    near, owner, centres, owners = np.full(count, np.inf), np.zeros(count, dtype=np.int64), [], []
    for radius in RADII:
        while near.max() > radius:
            new = int(near.argmax())
            gap = np.sqrt(np.maximum(0.0, 2 - 2 * (units @ units[new])))
            gap[new] = 0.0
            closer = gap < near
            near[closer], owner[closer] = gap[closer], len(centres)
            centres.append(new)
        owners.append((np.array(centres), owner.copy()))
    levels, inner, points = [], np.arange(count), np.arange(count)
    levels.append(_Level(points, np.zeros(count), inner, weights, inner, inner))
    for centre, owner in reversed(owners):
        below = levels[0]
        parent = owner[below.points]
        order = np.argsort(parent, kind="stable")
        # Children of one parent are put side by side.
        below.points, below.radius, below.weight, below.first, below.last = (x[order] for x in (below.points, below.radius, below.weight, below.first, below.last))
        below.node = np.argsort(order)[below.node]
        node = parent[order][below.node]
        far = np.sqrt(np.maximum(0.0, 2 - 2 * np.einsum("ij,ij->i", units, units[centre[node]])))
        radius = np.zeros(len(centre))
        np.maximum.at(radius, node, far)
        edges = np.searchsorted(parent[order], np.arange(len(centre) + 1))
        levels.insert(0, _Level(centre, radius, node, np.bincount(node, weights, len(centre)), edges[:-1], edges[1:]))
    return levels


def _cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", a[i[k : k + _SLICE]], b[j[k : k + _SLICE]]) for k in range(0, len(i), _SLICE)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _top(a: np.ndarray, b: np.ndarray, ra: np.ndarray, rb: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of top nodes that can hold a close pair, some rows at a time."""
    for k in range(0, len(a), 256):
        gap = np.sqrt(np.maximum(0.0, 2 - 2 * (a[k : k + 256] @ b.T)))
        i, j = np.nonzero(gap <= reach + ra[k : k + 256, None] + rb[None, :] + _SLACK)
        yield i + k, j


def walk(a: np.ndarray, b: np.ndarray, wa: np.ndarray, wb: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For two sets of unit vectors: how many vectors of the other set each one
    is linked to, and links (i, j) that connect all that are linked, with
    points of ``b`` numbered after those of ``a``."""
    ta, tb = cover_tree(a, wa), cover_tree(b, wb)
    reach = float(np.sqrt(2 - 2 * threshold))
    na, nb, links = np.zeros(len(a)), np.zeros(len(b)), []
    frontier = [(0, i, j) for i, j in _top(a[ta[0].points], b[tb[0].points], ta[0].radius, tb[0].radius, reach)]
    while frontier:
        depth, i, j = frontier.pop()
        la, lb = ta[depth], tb[depth]
        cosine = _cosines(a, b, la.points[i], lb.points[j])
        if depth == len(ta) - 1:
            i, j = i[cosine >= threshold], j[cosine >= threshold]
            np.add.at(na, la.points[i], lb.weight[j])
            np.add.at(nb, lb.points[j], la.weight[i])
            links.append(np.stack([la.points[i], lb.points[j] + len(a)], axis=1))
            continue
        gap = np.sqrt(np.maximum(0.0, 2 - 2 * cosine))
        span = la.radius[i] + lb.radius[j]
        whole = gap + span <= reach - _SLACK
        if whole.any():
            u, v = i[whole], j[whole]
            na += np.bincount(u, lb.weight[v], len(la.points))[la.node]
            nb += np.bincount(v, la.weight[u], len(lb.points))[lb.node]
            links.append(np.stack([la.points[u], lb.points[v] + len(a)], axis=1))
            # All below u are linked to v's centre, and all below v to u's.
            for level, nodes, shift in ((la, u, 0), (lb, v, len(a))):
                below = np.flatnonzero(np.isin(level.node, nodes))
                links.append(np.stack([below + shift, level.points[level.node[below]] + shift], axis=1))
        some = ~whole & (gap <= reach + span + _SLACK)
        i, j = i[some], j[some]
        for k in range(0, len(i), 4096):
            u, v = i[k : k + 4096], j[k : k + 4096]
            ka, kb = la.last[u] - la.first[u], lb.last[v] - lb.first[v]
            pair = np.repeat(np.arange(len(u)), ka * kb)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(ka * kb) - ka * kb, ka * kb)
            frontier.append((depth + 1, la.first[u][pair] + nth // kb[pair], lb.first[v][pair] + nth % kb[pair]))
    return na, nb, links


def _forest(links: list[np.ndarray], count: int) -> np.ndarray:
    """The smallest point linked, over any number of links, to each point."""
    ends = np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), dtype=np.int64)
    root = np.arange(count)
    while True:
        low = np.minimum(root[ends[:, 0]], root[ends[:, 1]])
        new = root.copy()
        np.minimum.at(new, root[ends[:, 0]], low)
        np.minimum.at(new, root[ends[:, 1]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.drop_duplicates(["key", "side"])
        a, b = (pair[pair.side == side] for side in (0, 1))
        same = b.empty
        b = a if same else b
        ua, ub = np.stack(a.unit.to_list()).astype(float), np.stack(b.unit.to_list()).astype(float)
        na, nb, links = walk(ua, ub, a.copies.to_numpy(float), b.copies.to_numpy(float), threshold)
        keys = np.concatenate([a.key, b.key])
        root = _forest([np.where(x >= len(a), x - len(a), x) for x in links] if same else links, len(a) if same else len(keys))
        rest = slice(0, len(a)) if same else slice(None)
        return pd.DataFrame({"key": keys[rest], "links": np.concatenate([na, nb])[rest].astype(np.int64), "root": keys[rest][root]})

    return compare


def _unit(vector: Column) -> Column:
    doubles = F.transform(vector, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(doubles, lambda x: x / norm)


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of the same label are linked from a cosine of ``threshold`` on;
    ``component_id`` is the smallest ``vec_id`` reachable over links. A null
    label, and a vector that is null, empty, zero or has a component that is
    null or not finite, links with nothing. Rows with equal vectors are
    compared once and counted each."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    key = F.when(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)), F.xxhash64("label", "embedding"))
    keyed = vectors.select("vec_id", "label", "embedding", key.alias("key"))
    alike = keyed.where("key is not null").groupBy("key", "label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    alike = stored(alike.select("key", "label", F.size("embedding").alias("dims"), _unit(vector).alias("unit"), "copies", "first"), "vectors")

    cells = stored(_cells(alike), "cells")
    sizes = cells.groupBy("label", "dims", "cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"), F.max("gap").alias("radius"), F.first("pivot").alias("pivot"))
    sizes = stored(sizes, "cell-sizes")
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    placed = cells.join(sizes.select("label", "dims", "cell", "parts"), ["label", "dims", "cell"]).withColumn("part", part)
    # A crowded cell has several parts around the same centre.
    nodes = sizes.select("label", "dims", "cell", "radius", "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    node = F.struct("cell", "part")
    left, right = (nodes.select("label", "dims", node.alias(n), F.col("radius").alias(f"{n}_radius"), F.col("pivot").alias(f"{n}_pivot")) for n in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("a_pivot", "b_pivot", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))
    reach = float(np.sqrt(2 - 2 * threshold))
    near = F.coalesce(apart <= F.col("a_radius") + F.col("b_radius") + reach + _SLACK, F.lit(True))
    pairs = left.join(right, ["label", "dims"]).where((F.col("a") <= F.col("b")) & near).select("label", "dims", "a", "b")
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")), F.struct(F.col("b").alias("node"), F.lit(1).alias("side"))))
    work = pairs.select("label", "dims", "a", "b", F.explode(sides).alias("s")).select("label", "dims", "a", "b", "s.side", "s.node.cell", "s.node.part")
    work = placed.join(work, ["label", "dims", "cell", "part"]).select("label", "dims", "a", "b", "side", "key", "unit", "copies")
    found = stored(work.groupBy("label", "dims", "a", "b").applyInPandas(_compare(threshold), "key long, links long, root long"), "vector-links")

    counts = found.groupBy("key").agg((F.sum("links") - 1).alias("n_links"))
    roots = connected_components(found.select("key", "root")).withColumnRenamed("node", "key")
    named = stored(alike.select("key", "first").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "vector-roots")
    first = named.groupBy("root").agg(F.min("first").alias("component_id"))
    result = stored(named.join(first, "root").join(counts, "key").select("key", "n_links", "component_id"), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(result, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _cells(alike: DataFrame) -> DataFrame:
    """Add the nearest pivot of each vector's label, its place among them
    (``cell``) and the distance. Labels without a pivot are one cell."""
    sample = alike.where(F.pmod(F.xxhash64("key"), F.lit(CELL)) == 0).select("label", "dims", "key", "unit").collect()
    pivots: dict[tuple, list] = {}
    for row in sorted(sample, key=lambda r: r.key):
        pivots.setdefault((row.label, row.dims), []).append(row.unit)
    shared = alike.sparkSession.sparkContext.broadcast({k: np.array(v) for k, v in pivots.items()})

    @F.pandas_udf("cell int, gap double, pivot array<double>")
    def nearest(label: pd.Series, dims: pd.Series, unit: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": 0, "gap": 0.0, "pivot": None}, index=label.index).astype({"pivot": object})
        for group, rows in unit.groupby([label, dims]):
            if (centres := shared.value.get(group)) is not None:
                cosine = np.stack(rows.to_list()) @ centres.T
                best = cosine.argmax(axis=1)
                gap = np.sqrt(np.maximum(0.0, 2 - 2 * cosine[np.arange(len(rows)), best]))
                out.loc[rows.index] = pd.DataFrame({"cell": best, "gap": gap, "pivot": [centres[i].tolist() for i in best]}, index=rows.index)
        return out

    return alike.withColumn("_near", nearest("label", "dims", "unit")).select("*", "_near.cell", "_near.gap", "_near.pivot").drop("_near")
