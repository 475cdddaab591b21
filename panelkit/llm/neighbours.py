"""Nearest neighbours by cosine through a permutation index, checked exactly.

Every vector is described by its nearest pivots in order.  The index holds, for
blocks of vectors, one inverted file per pivot with the vectors that have it and
at which place.  A query adds up, over its own pivots' files, how far the places
differ (Spearman's footrule over the shared pivots); the best share of each
block is then ranked by exact cosine.

Pivot orders alone miss neighbours where vectors are sparse or have many dimensions.
So the worst of a query's best finds becomes a bar, and all vectors that reach it are
looked up.  Those that share their nearest pivot form a group; a group is passed over
if the angles to its pivot show that none of it can reach the bar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
QUERIES_AT_ONCE = 256
#: Rounding errors of a cosine and of an angle stay below these.
COSINE_SLACK, ANGLE_SLACK = 1e-12, 1e-6


def unit_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector in double precision) of the rows that take part: not NULL or zero, all components finite."""
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    near = vectors @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :places].astype(np.int16)


def as_matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def search_block(stored: np.ndarray, orders: np.ndarray, wanted: np.ndarray, pivots: int, share: float, least: int):
    """For each wanted order of pivots, the best ``share`` of the stored ones by footrule distance."""
    places = orders.shape[1]
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    files = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))
    members, place = by_pivot // places, by_pivot % places
    keep = min(len(stored), max(least, int(np.ceil(share * len(stored)))))
    for order in wanted:
        parts = [slice(files[p], files[p + 1]) for p in order]
        gain = np.concatenate([places - np.abs(place[x] - at) for at, x in enumerate(parts)])
        total = np.bincount(np.concatenate([members[x] for x in parts]), gain, minlength=len(stored))
        yield np.argpartition(-total, keep - 1)[:keep]


def angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def bar(scores: np.ndarray, k: int) -> float:
    """The ``k``-th best score, or one that all reach if there are fewer."""
    return np.partition(scores, -k)[-k] - COSINE_SLACK if len(scores) >= k else -2.0


def reaching(
    vectors: np.ndarray, first: np.ndarray, targets: np.ndarray, pivots: np.ndarray, bars: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (target, vector) whose cosine reaches the target's bar; vectors are sorted by ``first``, their nearest pivot."""
    away = angles(targets, pivots)
    names, starts = np.unique(first, return_index=True)
    for pivot, lo, hi in zip(names, starts, [*starts[1:], len(first)], strict=True):
        group, at = vectors[lo:hi], away[:, pivot]
        spread = angles(group, pivots[pivot])
        # Two vectors are at least as far apart as their angles to a third one differ.
        gap = np.maximum(at - spread.max(), spread.min() - at) - ANGLE_SLACK
        asked = np.flatnonzero(np.cos(np.maximum(gap, 0)) >= bars)
        target, member = np.nonzero(targets[asked] @ group.T >= bars[asked, None])
        yield asked[target], lo + member


def paired_cosines(targets: np.ndarray, asker: np.ndarray, vectors: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Cosine of each pair, computed row by row: a matrix product may round those of equal vectors differently."""
    slices = (slice(at, at + BLOCK) for at in range(0, len(near), BLOCK))
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", targets[asker[x]], vectors[near[x]]) for x in slices)])


def nearest(
    table: DataFrame,
    every: int,
    k: int = 5,
    pivots: int = 128,
    places: int = 16,
    share: float = 0.05,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows of each row whose id is divisible by ``every``.

    Returns (query_id, rank, id, score), ``score`` being the cosine in double
    precision; equal scores go to the smaller id.  If fewer than ``k`` other rows take
    part, all are returned.  Rows with a NULL id or with a vector that is NULL, zero
    or not finite take no part; of rows that repeat an id, one does.  All vectors must have the same
    length.  ``pivots`` vectors of the table describe the others by their ``places``
    nearest pivots; the best of the ``share`` of every block with the likest pivots set
    the bar for all others.  These three only decide the speed: no nearer vector is missed.
    """
    rows = unit_vectors(table, id_col, vector_col).dropDuplicates(["id"])
    picked = rows.select("vector", F.xxhash64("vector").alias("hash")).distinct().orderBy("hash").limit(pivots)
    picked = [r.vector for r in picked.select("vector").collect()]
    schema = "query_id long, id long, score double"
    if not picked:
        found = table.sparkSession.createDataFrame([], schema)
    else:
        marks = unit(np.array(picked))
        width = min(places, len(marks))
        # Of equal vectors only the k + 1 smallest ids can be among the nearest: one may be the query itself.
        copies = Window.partitionBy("vector").orderBy("id")
        stored = rows.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n")
        # Each block of queries meets each block of vectors in a task of its own.  Both sides' numbers must have
        # the same type: equal numbers of different types go to different tasks.
        queries = rows.where(F.col("id") % every == 0)
        sizes = rows.agg(F.count("*"), F.count_if(F.col("id") % every == 0)).first()
        blocks, parts = (max(1, -(-n // BLOCK)) for n in sizes)
        stored = stored.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def search(here: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            if len(here) and len(wanted):
                ids, vectors = here["id"].to_numpy(), unit(as_matrix(here["vector"]))
                orders = nearest_pivots(vectors, marks, width)
                by_pivot = np.argsort(orders[:, 0], kind="stable")
                ids, vectors, orders = ids[by_pivot], vectors[by_pivot], orders[by_pivot]
                for at in range(0, len(wanted), QUERIES_AT_ONCE):
                    some = wanted.iloc[at : at + QUERIES_AT_ONCE]
                    own, targets = some["id"].to_numpy(), unit(as_matrix(some["vector"]))
                    asked = nearest_pivots(targets, marks, width)
                    hits = search_block(ids, orders, asked, len(marks), share, 4 * k)
                    found = zip(own, targets, hits, strict=True)
                    bars = np.array([bar(vectors[hit[ids[hit] != me]] @ target, k) for me, target, hit in found])
                    pairs = reaching(vectors, orders[:, 0], targets, marks, bars)
                    asker, near = map(np.concatenate, zip(*pairs, strict=True))
                    other = own[asker] != ids[near]
                    asker, near = asker[other], near[other]
                    score = paired_cosines(targets, asker, vectors, near)
                    order = np.lexsort((ids[near], -score, asker))
                    asker, near, score = asker[order], near[order], score[order]
                    best = np.arange(len(asker)) - np.searchsorted(asker, asker) < k
                    out.append((own[asker[best]], ids[near[best]], score[best]))
            return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)), strict=True)))

        found = stored.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
