"""Variable-returns efficiency frontier with one input and two outputs (input-oriented DEA).

The least input f(y) that a combination of units with shares adding up to one
needs for the outputs y is, by duality, the largest w . y + c over all planes with
w >= 0 that lie below every unit: w . y_j + c <= x_j.  Only the planes through
the lower hull of the units count, so f is the largest of a few facets, and a
unit's efficiency is f(y) / x.

Seen from the slopes w, every hull unit owns the region of slopes for which the
lowest plane rests on it.  Such a region is a small polygon, cut out of the
positive quadrant by the other units one at a time, and its corners are the facets.

As with constant returns, every partition first reduces itself to its own hull
per group, and only these few units are shuffled for the final facets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.frontier import reduce_partitions

#: Steepest slope considered, for outputs and inputs scaled to at most one.
STEEPEST = 1e9
TOLERANCE = 1e-12
ADDED_AT_ONCE = 64


def _corners(units: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Corners of the region of slopes that a unit owns, and which of them are real (not at the steepest slope)."""
    # Lines a . w <= b; the first four bound the quadrant, in turning order.
    a = np.vstack([[[0, -1], [1, 0], [0, 1], [-1, 0]], units[:, :2] - units[own, :2]])
    b = np.concatenate([[0, STEEPEST, STEEPEST, 0], units[:, 2] - units[own, 2]])
    length = np.maximum(np.hypot(a[:, 0], a[:, 1]), TOLERANCE)
    edges = [0, 1, 2, 3]
    while True:
        after = edges[1:] + edges[:1]
        det = a[edges, 0] * a[after, 1] - a[edges, 1] * a[after, 0]
        corners = np.column_stack([
            b[edges] * a[after, 1] - a[edges, 1] * b[after], a[edges, 0] * b[after] - b[edges] * a[after, 0]
        ]) / det[:, None]
        beyond = (a @ corners.T - b[:, None]) / (length[:, None] * (1 + np.abs(corners).max(axis=1)))
        beyond[edges] = 0
        worst = int(beyond.max(axis=1).argmax())
        cut = beyond[worst] > TOLERANCE
        if not cut.any():
            steep = {1, 2}
            return corners, np.array([not steep & {e, f} for e, f in zip(edges, after, strict=True)])
        if cut.all():
            return np.zeros((0, 2)), np.zeros(0, bool)
        # The cut corners follow one another; the new line takes the place of the edges between them.
        first = next(i for i in range(len(edges)) if cut[i] and not cut[i - 1])
        edges, cut = edges[first:] + edges[:first], np.roll(cut, -first)
        edges = [edges[0], worst, *edges[int(cut.sum()) :]]
        # A parallel neighbour is looser than the new line; between opposite ones no region is left.
        for beside in {edges[2 % len(edges)], edges[0]}:
            if abs(a[worst, 0] * a[beside, 1] - a[worst, 1] * a[beside, 0]) <= TOLERANCE * length[worst] * length[beside]:
                edges.remove(beside)
        if len(edges) < 3:
            return np.zeros((0, 2)), np.zeros(0, bool)


def _facets(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which units lie on the lower hull, and the planes (w1, w2, c) of its real and its steepest facets."""
    on_hull, real, steep = np.zeros(len(units), bool), [], []
    for own in range(len(units)):
        corners, inside = _corners(units, own)
        on_hull[own] = len(corners) > 0
        planes = np.column_stack([corners, units[own, 2] - corners @ units[own, :2]])
        real.append(planes[inside])
        steep.append(planes[~inside])
    return on_hull, np.vstack(real), np.vstack(steep)


def lower_hull(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (y1, y2, x) on the lower hull and its facets (w1, w2, c).

    Starts from a few cheap units and adds those that lie farthest below the hull so far, until none does.
    """
    units = np.unique(units, axis=0)
    scale = np.where(units.max(axis=0) > 0, units.max(axis=0), 1.0)
    scaled = units / scale
    chosen = np.zeros(len(units), bool)
    chosen[np.argsort(scaled[:, 2], kind="stable")[:ADDED_AT_ONCE]] = True
    while True:
        members = np.flatnonzero(chosen)
        on_hull, real, steep = _facets(scaled[members])
        height = lambda planes: (scaled[:, :2] @ planes[:, :2].T + planes[:, 2]).max(axis=1, initial=-np.inf) - scaled[:, 2]
        # Only steep planes tell that outputs lie beyond those of all members; they are less exact.
        below = np.maximum(height(real) - TOLERANCE, np.where(height(steep) > 1e-5, 1.0, 0.0))
        below[members] = 0
        if not (below > 0).any():
            planes = np.unique(np.round(real, 14), axis=0)
            return units[members[on_hull]], planes * scale[2] / np.array([scale[0], scale[1], 1.0])
        chosen[members[~on_hull]] = False
        chosen[np.argsort(-below, kind="stable")[: min(ADDED_AT_ONCE, int((below > 0).sum()))]] = True


def convex_frontier(units: DataFrame, group: list[str], y1: str, y2: str, x: str) -> DataFrame:
    """Per group, the facets ``array<struct<w1, w2, c>>`` of the least input for given outputs.

    Inputs are above zero and outputs at least zero.  A NULL group key forms a group of its own.
    """
    columns = ["y1", "y2", "x"]
    base = units.select(*group, *[F.col(c).cast("double").alias(n) for c, n in zip((y1, y2, x), columns, strict=True)])
    keys = ", ".join(f"{k} {units.schema[k].dataType.simpleString()}" for k in group)

    def named(rows: np.ndarray, names: list[str], pdf: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        for at, key in enumerate(group):
            out.insert(at, key, pdf[key].iloc[0])
        return out

    hulls = base.mapInPandas(
        reduce_partitions(group, lambda pdf, _: named(lower_hull(pdf[columns].to_numpy(float))[0], columns, pdf)),
        f"{keys}, y1 double, y2 double, x double",
    )
    facets = hulls.groupBy(*group).applyInPandas(
        lambda pdf: named(lower_hull(pdf[columns].to_numpy(float))[1], ["w1", "w2", "c"], pdf),
        f"{keys}, w1 double, w2 double, c double",
    )
    return facets.groupBy(*group).agg(F.collect_list(F.struct("w1", "w2", "c")).alias("facets"))


def least_input(facets: Column, y1: Column, y2: Column) -> Column:
    """Least input for the outputs (y1, y2) on a frontier."""
    return F.array_max(F.transform(facets, lambda w: w["w1"] * y1 + w["w2"] * y2 + w["c"]))
