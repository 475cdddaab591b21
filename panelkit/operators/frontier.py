"""Constant-returns efficiency frontier with one input and two outputs (input-oriented DEA).

With a single input x, unit j offers the output mix r_j = (y1_j / x_j, y2_j / x_j)
per unit of input.  The efficiency of a point p = (y1 / x, y2 / x) is

    theta(p) = min sum(mu_j)  subject to  sum(mu_j r_j) >= p,  mu >= 0,

whose dual is max w . p over the polygon {w >= 0 : w . r_j <= 1 for all j}.
The polygon's vertices come from the upper-right convex hull of the r_j, so
theta(p) is the largest w . p over a handful of hull facets.

The hull is found in two rounds: every partition of units reduces itself to
its own hull per year (a hull vertex of all units is a hull vertex of every
subset that holds it), and each year's few candidates are reduced once more.  The
facet weights are then attached to every unit by year and evaluated with a
higher-order array function, so the scoring of units stays inside the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRONTIER_TOLERANCE = 1e-9


def _upper_right_chain(r1: np.ndarray, r2: np.ndarray) -> np.ndarray:
    """Indices of the upper-right convex hull, from the highest r2 to the highest r1."""
    if len(r1) == 0:
        return np.array([], dtype=int)
    order = np.lexsort((-r2, -r1))  # from the highest r1; of equals, the highest r2 first
    highest = np.maximum.accumulate(r2[order])
    better = np.concatenate([[True], r2[order][1:] > highest[:-1]])  # others are dominated
    order = order[better][::-1]
    chain: list[int] = []
    for i in order:
        while len(chain) >= 2:
            a, b = chain[-2], chain[-1]
            cross = (r1[b] - r1[a]) * (r2[i] - r2[a]) - (r2[b] - r2[a]) * (r1[i] - r1[a])
            if cross >= 0:
                chain.pop()
            else:
                break
        chain.append(i)
    return np.array(chain, dtype=int)


def hull_points(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Rows of ``pdf`` (group keys, r1, r2) on its upper-right hull."""
    idx = _upper_right_chain(pdf["r1"].to_numpy(float), pdf["r2"].to_numpy(float))
    return pdf.iloc[idx][[*keys, "r1", "r2"]]


def facet_weights(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Dual vertices (w1, w2) of one group's hull: the facets theta is maximised over."""
    r1, r2 = pdf["r1"].to_numpy(float), pdf["r2"].to_numpy(float)
    chain = _upper_right_chain(r1, r2)
    weights = []
    top, right = chain[0], chain[-1]
    if r2[top] > 0:
        weights.append((0.0, 1.0 / r2[top]))
    if r1[right] > 0:
        weights.append((1.0 / r1[right], 0.0))
    for a, b in zip(chain[:-1], chain[1:]):
        det = r1[a] * r2[b] - r2[a] * r1[b]
        if det != 0:
            weights.append(((r2[b] - r2[a]) / det, (r1[a] - r1[b]) / det))
    out = pd.DataFrame({"w1": [w[0] for w in weights], "w2": [w[1] for w in weights]})
    for k in keys:
        out.insert(len(out.columns) - 2, k, pdf[k].iloc[0])
    return out


def reduce_partitions(keys: list[str], keep=hull_points):
    """Task function that reduces a partition's Arrow batches to what ``keep`` leaves of each group.

    Each batch is reduced together with what was left before, so memory stays at one batch plus the rest.
    """

    def run(batches):
        kept: dict = {}
        for pdf in batches:
            for grp, part in pdf.groupby(keys, sort=False, dropna=False):
                prev = kept.get(grp)
                kept[grp] = keep(part if prev is None else pd.concat([prev, part], ignore_index=True), keys)
        yield from kept.values()

    return run


def frontier(points: DataFrame, group: str | list[str], r1: str, r2: str) -> DataFrame:
    """Per group, the array of facet weights ``array<struct<w1, w2>>`` of its frontier.

    ``group`` names one or more key columns (a NULL key value forms its own
    group).  Each input partition first reduces itself to its hull per group
    (no shuffle); only those few candidates are shuffled by group for the
    final hull, so a group holding most units never gathers them in one task.
    """
    keys = [group] if isinstance(group, str) else list(group)
    key_ddl = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in keys)
    base = points.select(*keys, F.col(r1).cast("double").alias("r1"), F.col(r2).cast("double").alias("r2"))
    local = base.mapInPandas(reduce_partitions(keys), f"{key_ddl}, r1 double, r2 double")
    weights = local.groupBy(*keys).applyInPandas(
        lambda pdf: facet_weights(pdf, keys), f"{key_ddl}, w1 double, w2 double"
    )
    return weights.groupBy(*keys).agg(F.collect_list(F.struct("w1", "w2")).alias("facets"))


def _two_layers(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Points on the hull, and those on the hull of the rest; of equal points one lies on each."""
    first = _upper_right_chain(pdf["r1"].to_numpy(float), pdf["r2"].to_numpy(float))
    rest = pdf.drop(pdf.index[first])
    return pd.concat([pdf.iloc[first][[*keys, "r1", "r2"]], hull_points(rest, keys)], ignore_index=True)


def _without_each(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """For each hull point of one group, the facet weights of the frontier that the other points make."""
    out = []
    for at in _upper_right_chain(pdf["r1"].to_numpy(float), pdf["r2"].to_numpy(float)):
        rest = pdf.drop(pdf.index[at])
        if len(rest):
            facets = facet_weights(rest, keys)
            point = pdf.iloc[at]
            out.append([*(point[k] for k in keys), point["r1"], point["r2"], facets["w1"].tolist(), facets["w2"].tolist()])
    return pd.DataFrame(out, columns=[*keys, "r1", "r2", "w1", "w2"])


def frontiers_without_each(points: DataFrame, group: list[str], r1: str, r2: str) -> DataFrame:
    """Per group and point of its frontier's hull (r1, r2), the ``facets`` of the frontier without that point.

    Only the hull and the hull of all other points matter, so every partition
    first reduces itself to these two layers.
    """
    key_ddl = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in group)
    base = points.select(*group, F.col(r1).cast("double").alias("r1"), F.col(r2).cast("double").alias("r2"))
    layers = base.mapInPandas(reduce_partitions(group, _two_layers), f"{key_ddl}, r1 double, r2 double")
    without = layers.groupBy(*group).applyInPandas(
        lambda pdf: _without_each(pdf.reset_index(drop=True), group),
        f"{key_ddl}, r1 double, r2 double, w1 array<double>, w2 array<double>",
    )
    return without.select(*group, "r1", "r2", F.arrays_zip("w1", "w2").alias("facets"))


def efficiency(facets: Column, p1: Column, p2: Column) -> Column:
    """Largest ``w . p`` over the facet weights: the efficiency of point p against that frontier."""
    return F.aggregate(
        facets, F.lit(0.0), lambda acc, w: F.greatest(acc, w["w1"] * p1 + w["w2"] * p2)
    )


def reference_points(points: Column, facets: Column, theta: Column, p1: Column, p2: Column) -> Column:
    """The fewest frontier points whose combination uses ``theta`` of the input of point p and yields its outputs.

    ``points`` is an array of structs that start with a name and hold r1 and r2.  The
    result is an array of one or two structs (point, share), the shares adding up to
    ``theta``.  Of equally good answers, the one whose names come first is given.  Only
    points on the facet that determines the efficiency of p can take part.
    """
    facet = F.array_max(F.transform(facets, lambda w: F.struct((w["w1"] * p1 + w["w2"] * p2).alias("theta"), w["w1"], w["w2"])))
    near = F.filter(
        F.array_sort(points), lambda r: F.abs(facet["w1"] * r["r1"] + facet["w2"] * r["r2"] - 1) <= FRONTIER_TOLERANCE
    )
    least = 1 - FRONTIER_TOLERANCE
    alone = F.filter(near, lambda r: (theta * r["r1"] >= p1 * least) & (theta * r["r2"] >= p2 * least))

    def pair(a: Column, b: Column) -> Column:
        area = a["r1"] * b["r2"] - b["r1"] * a["r2"]
        return F.array(
            F.struct(a.alias("point"), F.try_divide(p1 * b["r2"] - p2 * b["r1"], area).alias("share")),
            F.struct(b.alias("point"), F.try_divide(a["r1"] * p2 - a["r2"] * p1, area).alias("share")),
        )

    pairs = F.flatten(F.transform(near, lambda a: F.transform(F.filter(near, lambda b: b > a), lambda b: pair(a, b))))
    pairs = F.filter(pairs, lambda both: (both[0]["share"] > 0) & (both[1]["share"] > 0))
    single = F.transform(F.slice(alone, 1, 1), lambda r: F.struct(r.alias("point"), theta.alias("share")))
    return F.when(F.size(alone) > 0, single).otherwise(F.get(pairs, F.lit(0)))


def snap_to_one(theta: Column, cap: bool = True) -> Column:
    """Treat values within the tolerance of 1 as exactly 1 (and cap at 1 when ``cap``)."""
    snapped = F.when(F.abs(theta - 1.0) <= FRONTIER_TOLERANCE, F.lit(1.0)).otherwise(theta)
    return F.least(snapped, F.lit(1.0)) if cap else snapped
