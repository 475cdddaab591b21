"""Document quality without hand-made labels.

Simple heuristics vote on every document: good, poor or no opinion.  Their
accuracies are estimated with expectation-maximisation from how often each
combination of votes occurs in the whole corpus.  The posterior of a
combination then labels a bounded sample of documents, on which a hashed
linear scorer of character shapes is trained; it scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import hashed

GOOD, POOR, SILENT = 1, 0, 2
#: Share of a text, the value up to which it speaks for the text, and the value from which it speaks against it.
HEURISTICS = {
    "capitals among letters": (0.15, 0.30),
    "letters that are capitals after a capital": (0.05, 0.15),
    "signs among characters": (0.01, 0.03),
    "spaces next to a sign": (0.03, 0.10),
    "words equal to the word before": (0.04, 0.12),
    "words equal to the word two before": (0.08, 0.16),
}
ORDERS = 4
BITS = 14
WIDTH = 1 << BITS
SCALE = 10.0
CAPITAL, SMALL, DIGIT, SPACE, LINE = 1, 2, 3, 4, 5
PROSE_MARKS = ".,;:'\"-()?"


def shapes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Kind of each character (other signs stay apart from each other) and where each text starts."""
    points, starts = hashed.codepoints(texts, ORDERS)
    small, _ = hashed.codepoints([t.lower() if len(t.lower()) == len(t) else t for t in texts], ORDERS)
    kinds = np.where(points > 127, 6, points + 8).astype(np.uint32)
    kinds[hashed.is_letter(points)] = SMALL
    kinds[points != small] = CAPITAL
    kinds[(points >= 48) & (points < 58)] = DIGIT
    kinds[(points == 32) | (points == 9)] = SPACE
    kinds[(points == 10) | (points == 13)] = LINE
    return kinds, starts


def repeats(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words, words equal to the one before, and words equal to the one two before."""
    hashes, bounds = hashed.word_hashes(texts, letters=False)
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = [np.diff(bounds)]
    for step in (1, 2):
        same = (hashes[step:] == hashes[:-step]) & (owners[step:] == owners[:-step])
        found.append(np.bincount(owners[step:][same], minlength=len(texts)))
    return tuple(found)


def shares(texts: list[str]) -> np.ndarray:
    """The heuristics' shares of each text (texts x heuristics)."""
    kinds, starts = shapes(texts)
    words, once, twice = repeats(texts)

    def count(mask: np.ndarray) -> np.ndarray:
        return hashed.sums_by_text(mask, starts)

    capital, space = kinds == CAPITAL, (kinds == SPACE) | (kinds == LINE)
    sign = (kinds > LINE) & ~np.isin(kinds, [ord(c) + 8 for c in PROSE_MARKS])
    after, beside = capital.copy(), space.copy()
    after[1:] &= capital[:-1]
    beside[1:] &= sign[:-1]
    letters, words = np.maximum(count(capital | (kinds == SMALL)), 1), np.maximum(words, 1)
    size = np.maximum(np.diff(starts) - ORDERS, 1)
    return np.stack(
        [count(capital) / letters, count(after) / letters, count(sign) / size, count(beside) / words, once / words, twice / words],
        axis=1,
    )


def votes(texts: list[str]) -> np.ndarray:
    """Votes of all heuristics packed into one number per text, base 3; texts without a word get -1."""
    found = shares(texts)
    limits = np.array(list(HEURISTICS.values()))
    ballots = np.where(found <= limits[:, 0], GOOD, np.where(found >= limits[:, 1], POOR, SILENT))
    packed = ballots @ (3 ** np.arange(len(limits)))
    return np.where(repeats(texts)[0] > 0, packed, -1)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shape n-grams starting at each character (orders x characters) and where each text starts."""
    kinds, starts = shapes(texts)
    rows, mixed = [], np.zeros(len(kinds), np.uint32)
    for k in range(ORDERS):
        mixed = mixed * np.uint32(0x01000193)
        mixed[: len(kinds) - k] += kinds[k:] + np.uint32(k + 1)
        rows.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.stack(rows), starts


def accuracies(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Posterior chance of being good for each vote pattern, from the patterns' counts.

    Expectation-maximisation over two classes; heuristics are taken as independent
    within a class.  It starts from the share of good votes.
    """
    keys = sorted(k for k in patterns if k >= 0)
    if not keys:
        return {}
    ballots = np.array(keys)[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    counts = np.array([patterns[k] for k in keys], float)
    against = (ballots == POOR).any(axis=1)
    good = np.where(against, 0.1, 0.9)
    cast = np.stack([ballots == v for v in range(3)], 2).astype(float)
    for _ in range(rounds):
        logs = []
        for part in (good, 1 - good):
            weight = part * counts
            rates = (np.einsum("p,phv->hv", weight, cast) + 0.5) / (weight.sum() + 1.5)
            logs.append(np.einsum("phv,hv->p", cast, np.log(rates)) + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(keys, good.tolist(), strict=True))


def vote_patterns(docs: DataFrame) -> DataFrame:
    """``text`` with its ``votes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in hashed.text_chunks(batch[0]):
                yield pa.record_batch([batch[0].slice(first, len(some)), pa.array(votes(some))], ["text", "votes"])

    return docs.select("text").mapInArrow(run, "text string, votes long")


def train(docs: DataFrame, sample: int = 100) -> np.ndarray:
    """Scorer weights, learned from all rows of (text): votes of every row, features of a sample.

    The sample holds at most ``sample`` different texts of each vote pattern, of
    which there are at most 3 to the number of heuristics; each is weighted by its
    pattern's posterior.
    """
    voted = vote_patterns(docs.where("text IS NOT NULL"))
    good = accuracies(dict(map(tuple, voted.groupBy("votes").count().collect())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in hashed.text_chunks(batch[1]):
                grams, starts = features(some)
                again = repeats(some)
                found = [np.unique(grams[:, lo:hi], return_counts=True) for lo, hi in zip(starts, starts[1:])]
                yield pa.record_batch(
                    [batch[0].slice(first, len(some)),
                     pa.array([x.astype(np.uint16).tobytes() for x, _ in found], pa.binary()),
                     pa.array([(n / n.sum()).astype(np.float32).tobytes() for _, n in found], pa.binary()),
                     pa.array(again[1] / np.maximum(again[0], 1))],
                    ["votes", "grams", "shares", "again"],
                )

    rows = hashed.sample_texts(voted, "votes", sample).select("votes", "text")
    rows = rows.mapInArrow(run, "votes long, grams binary, shares binary, again double").where("votes >= 0").collect()
    rows.sort(key=lambda r: (r.votes, bytes(r.grams), bytes(r.shares)))
    examples = []
    for row in rows:
        at = np.append(np.frombuffer(row.grams, np.uint16).astype(np.int64), WIDTH)
        values = np.append(np.frombuffer(row.shares, np.float32), row.again) * SCALE
        examples.append((at, values, np.array([1 - good[row.votes], good[row.votes]])))
    weights = hashed.train_multinomial(examples, WIDTH + 1, 2, passes=5, l1=0.01)
    weights[: WIDTH + 1] *= SCALE
    return weights[:, 1] - weights[:, 0]


def qualities(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Chance from 0 to 1 that each text is good; 0 for texts without a word."""
    grams, starts = features(texts)
    words, again, _ = repeats(texts)
    sums = sum(hashed.sums_by_text(weights[row], starts) for row in grams) / (ORDERS * np.diff(starts))
    total = sums + weights[WIDTH] * again / np.maximum(words, 1) + weights[WIDTH + 1]
    return np.where(words > 0, 1 / (1 + np.exp(-np.clip(total, -500, 500))), 0.0)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, quality) of every row: the chance from 0 to 1 that a document is good.

    NULL texts and texts without a word have quality 0.  Rows with NULL or repeated
    ids are kept as they are; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in hashed.text_chunks(batch[1]):
                scores = pa.array(qualities(some, weights))
                yield pa.record_batch([batch[0].slice(first, len(some)), scores], ["id", "quality"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, quality double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """The documents of at least that quality, by a scorer trained on these documents."""
    weights = train(docs)
    return hashed.keep_texts(docs, lambda texts: qualities(texts, weights) >= least)
