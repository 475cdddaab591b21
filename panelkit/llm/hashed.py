"""Hashed text features, computed for many texts at once, and a linear learner for them.

Texts are handled in chunks of about a quarter of a million characters, so temporary arrays
stay small; a longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 18
#: Rows that a ranking may keep while Spark still limits it before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
SLICE = 900
STEP = np.uint64(0x100000001B3)
BACK = np.uint64(pow(0x100000001B3, -1, 1 << 64))
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of consecutive rows; NULL counts as empty."""
    texts = column.to_pylist()
    first, held = 0, 0
    for row, text in enumerate(texts):
        texts[row] = text or ""
        held += len(texts[row])
        if held >= CHUNK or row == len(texts) - 1:
            yield first, texts[first : row + 1]
            first, held = row + 1, 0


@cache
def letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def codepoints(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts, each followed by ``gap`` spaces, and where each text starts (and the last ends)."""
    space = " " * gap
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + gap
    joined = (space.join(texts) + space).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, "<u4"), np.concatenate([[0], np.cumsum(sizes)])


def is_letter(points: np.ndarray) -> np.ndarray:
    return letter_table()[np.minimum(points, 0xFFFF)] | (points > 0xFFFF)


@cache
def digit_table() -> np.ndarray:
    return np.array([chr(i).isdecimal() for i in range(1 << 16)])


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@cache
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(STEP, 2 * CHUNK), _powers(BACK, 2 * CHUNK)


def word_hashes(
    texts: list[str], letters: bool = True, first: int = 1 << 40, digits: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the words before each text (one more entry for the end).

    Words are runs of letters, in lower case, and with ``digits`` also runs of digits;
    without ``letters``, runs of anything but white space, as they are.  Only their
    ``first`` characters count.
    """
    points, starts = codepoints([t.lower() for t in texts] if letters else texts, 1)
    inside = is_letter(points) if letters else points > 32
    if digits:
        kind = inside + 2 * digit_table()[np.minimum(points, 0xFFFF)].astype(np.int8)
        edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
        word = kind[edge[:-1]] > 0
        begin, end = edge[:-1][word], edge[1:][word]
    else:
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, end = edge[::2], edge[1::2]
    powers, back = _chunk_powers()
    if len(points) > len(powers):
        powers, back = _powers(STEP, len(points)), _powers(BACK, len(points))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(points * powers[: len(points)], dtype=np.uint64)])
    hashes = (sums[np.minimum(end, begin + first)] - sums[begin]) * back[begin] * MIX
    return hashes ^ hashes >> np.uint64(32), np.searchsorted(begin, starts)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``, zero where a text has none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def keep_texts(docs: DataFrame, decide: Callable[[list[str]], np.ndarray], text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``decide`` accepts; NULL counts as empty."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, bool), *(decide(some) for _, some in text_chunks(batch[at]))]
            yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def sample_texts(
    rows: DataFrame, group: str, limit: int, text: str = "text", labels: DataFrame | None = None, key: str = "doc_id"
) -> DataFrame:
    """At most ``limit`` different texts of each group, one row each.

    They are those with the smallest hashes in each of the group's slices.  A slice is
    short enough for Spark to cut it in every task before the shuffle, so each task
    sends at most ``SLICE`` hashes of it.  The group may stand in ``labels``, a table
    with the same ``key``: only keys and hashes are joined with it, never whole texts.
    """
    marked = rows.where(F.col(text).isNotNull()).withColumn("_hash", F.xxhash64(text))
    grouped, same = marked, [group, "_hash"]
    if labels is not None:
        grouped, same = marked.select(key, "_hash").join(labels.select(key, group), key), ["_hash"]
        marked = marked.select(text, "_hash")
    slices = -(-limit // SLICE)
    order = Window.partitionBy(group, F.pmod("_hash", F.lit(slices))).orderBy("_hash")
    chosen = grouped.where(F.col(group).isNotNull()).select(group, "_hash").distinct()
    chosen = chosen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= limit // slices).drop("_n")
    return marked.join(F.broadcast(chosen), same).dropDuplicates([group, "_hash"])


class FollowTheLeader:
    """Follow-the-regularised-leader with elastic-net penalties and a step size of its own for every weight."""

    def __init__(self, width: int, outputs: int, rate: float, l1: float, l2: float):
        self.sums, self.squares = np.zeros((width, outputs)), np.zeros((width, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, weights: np.ndarray, slope: np.ndarray) -> None:
        squares = self.squares[at]
        grown = squares + slope**2
        self.sums[at] += slope - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = grown


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


Example = tuple[np.ndarray, np.ndarray, np.ndarray]


def train_multinomial(
    examples: list[Example], width: int, classes: int, passes: int = 3, rate: float = 0.5, l1: float = 0.05, l2: float = 0.1
) -> np.ndarray:
    """Weights (width + 1, classes), the last row for the bias, from (features, values, class shares) examples."""
    leader = FollowTheLeader(width + 1, classes, rate, l1, l2)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, values, shares = examples[i]
            at, values = np.append(at, width), np.append(values, 1.0)
            weights = leader.weights(at)
            leader.learn(at, weights, values[:, None] * (softmax(values @ weights) - shares))
    return leader.weights()
