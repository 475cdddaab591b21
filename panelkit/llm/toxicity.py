"""Toxicity severity by cumulative-link ordinal regression on hashed words.

One set of word weights serves all grades: the chance that a text's grade is at
most k is the logistic function of threshold k less the text's score.  The
expected grade is the severity.  Weights are never negative: harmless words
cannot make up for toxic ones, however long the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import hashed

BITS = 20
#: Features are whole words and their first letters, so many of them: inflected and compound words share a stem.
STEMS = (1 << 40, 5, 6)
#: Features in fewer toxic learning texts, or not so many times more frequent in them than in others, get no weight.
LEAST_TEXTS, TELLING_RATIO = 5, 3
#: A word marks toxic texts if it is so many times more frequent in them than in others.
MARKER_RATIO = 20


@dataclass
class SeverityModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    """Ascending, one fewer than there are grades; empty if nothing was learned."""


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and stems of all texts (features x words), and the words before each text."""
    rows = []
    for salt, first in enumerate(STEMS):
        hashes, bounds = hashed.word_hashes(texts, first=first)
        rows.append(((hashes + np.uint64(salt)) * hashed.MIX >> np.uint64(64 - BITS)).astype(np.int64))
    return np.stack(rows), bounds


def feature_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each text and how often they occur."""
    rows, bounds = text_features(texts)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(rows[:, lo:hi], return_counts=True)


def labelled_words(
    texts: DataFrame, sample: int, labels: DataFrame | None = None, id_col: str = "doc_id"
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(toxic, words, counts) of at most ``sample`` different texts with each label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in hashed.text_chunks(batch[1]):
                found = list(feature_counts(some))
                yield pa.record_batch(
                    [batch[0].slice(first, len(some)),
                     pa.array([x.astype(np.int32).tobytes() for x, _ in found], pa.binary()),
                     pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary())],
                    ["toxic", "words", "counts"],
                )

    if labels is None:
        texts = texts.select(F.col("toxic").cast("int"), "text").where("toxic IN (0, 1)")
    else:
        labels = labels.select(id_col, F.col("toxic").cast("int")).where("toxic IN (0, 1)")
    rows = hashed.sample_texts(texts, "toxic", sample, labels=labels, key=id_col).select("toxic", "text")
    rows = rows.mapInArrow(run, "toxic int, words binary, counts binary").collect()
    rows.sort(key=lambda r: (r.toxic, bytes(r.words)))
    return [(r.toxic, np.frombuffer(r.words, np.int32), np.frombuffer(r.counts, np.int32)) for r in rows]


def raised(texts: list[tuple[int, np.ndarray, np.ndarray]], ratio: float) -> np.ndarray:
    """Features in at least ``LEAST_TEXTS`` toxic texts and ``ratio`` times more frequent there than in others."""
    seen = np.zeros((2, 1 << BITS))
    for toxic, words, _ in texts:
        seen[toxic, words] += 1
    clean, bad = (max(1, sum(t[0] == k for t in texts)) for k in (0, 1))
    return (seen[1] >= LEAST_TEXTS) & (seen[1] / bad > ratio * (seen[0] + 0.1) / clean)


def severity_grades(texts: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Grade 0 for texts without the label, 1 for mild and 2 for severe ones.

    A toxic text is severe if it holds more marker words, those far more frequent in
    toxic texts than in others, than the median of the toxic texts with any.
    """
    marker = raised(texts, MARKER_RATIO)
    held = np.array([toxic * counts[marker[words]].sum() for toxic, words, counts in texts])
    middle = np.median(held[held > 0]) if held.any() else 0
    return np.array([t[0] for t in texts]) + (held > middle)


def train(
    labelled: DataFrame, sample: int = 3000, steps: int = 60_000, rate: float = 1.0, l1: float = 0.5,
    labels: DataFrame | None = None, id_col: str = "doc_id",
) -> SeverityModel:
    """Learn from (text, toxic) rows, at most ``sample`` different texts with each label.

    If the labels are a table of their own, give it as ``labels`` (id, toxic) and the
    texts as (id, text) rows.  That moves only the learning texts between tasks, which a
    join beforehand would do with all.  Rows with a NULL or a label other than 0 and 1 are left out.  The learner is shown
    about ``steps`` texts, going over them as often as that takes.
    """
    texts = labelled_words(labelled, sample, labels, id_col)
    if len({t[0] for t in texts}) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    grades = severity_grades(texts)
    grades = np.unique(grades, return_inverse=True)[1]
    telling = raised(texts, TELLING_RATIO)
    texts = [(toxic, words[telling[words]], counts[telling[words]]) for toxic, words, counts in texts]
    leader = hashed.FollowTheLeader(1 << BITS, 1, rate, l1, 0.01)
    shares = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    thresholds = np.log(shares / (1 - shares))
    order = np.random.default_rng(0)
    step = 0
    for _ in range(-(-steps // len(texts))):
        for i in order.permutation(len(texts)):
            _, words, counts = texts[i]
            values, weights = (1 + np.log(counts))[:, None], np.maximum(leader.weights(words), 0)
            score, grade = float((values * weights).sum()), grades[i]
            below = 1 / (1 + np.exp(np.clip(score - thresholds, -30, 30)))
            high = below[grade] if grade < len(thresholds) else 1.0
            low = below[grade - 1] if grade else 0.0
            leader.learn(words, weights, values * (1 - high - low))
            step += 1
            move, chance = rate / np.sqrt(step), max(high - low, 1e-6)
            if grade < len(thresholds):
                thresholds[grade] += move * min(1.0, high * (1 - high) / chance)
            if grade:
                thresholds[grade - 1] -= move * min(1.0, low * (1 - low) / chance)
            thresholds = np.maximum.accumulate(thresholds + np.arange(len(thresholds)) * 1e-9)
    weights = np.maximum(leader.weights()[:, 0], 0)
    words = np.flatnonzero(weights)
    return SeverityModel(words, weights[words], thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, severity, grade, toxic) of every row.

    ``severity`` is the expected grade, ``grade`` the most probable one (the lower of
    equals), ``toxic`` whether a grade above 0 is more probable than not.  NULL and
    empty texts, and all texts if nothing was learned, have severity 0.  Rows with
    NULL or repeated ids are kept as they are; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[model.words] = model.weights
        for batch in batches:
            for first, some in hashed.text_chunks(batch[1]):
                rows, bounds = text_features(some)
                owners = np.tile(np.repeat(np.arange(len(some)), np.diff(bounds)), len(rows))
                hashes = rows.ravel()
                hit = np.flatnonzero(table[hashes])
                pairs, counts = np.unique(owners[hit] << BITS | hashes[hit], return_counts=True)
                parts = (1 + np.log(counts)) * table[pairs & ((1 << BITS) - 1)]
                scores = np.bincount(pairs >> BITS, parts, minlength=len(some))
                below = 1 / (1 + np.exp(np.clip(scores[:, None] - model.thresholds, -500, 500)))
                edge = np.ones((len(some), 1))
                chances = np.diff(np.concatenate([0 * edge, below, edge], axis=1), axis=1)
                chances[np.diff(bounds) == 0] = np.eye(chances.shape[1])[0]
                yield pa.record_batch(
                    [batch[0].slice(first, len(some)), pa.array(chances @ np.arange(chances.shape[1], dtype=float)),
                     pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(chances[:, 0] < 0.5)],
                    ["id", "severity", "grade", "toxic"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, severity double, grade int, toxic boolean").withColumnRenamed("id", id_col)
