"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all learning texts.  The weights are learned with
follow-the-regularised-leader on a bounded sample of different texts per
language, and a temperature fitted on texts left out of it calibrates the
scores.  Term frequencies are shares of a text's n-grams, so a score is a plain
sum over its characters and texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import hashed

ORDERS = 3
BITS = 16
WIDTH = 1 << BITS
SCALE = 30.0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    """(WIDTH + 1, languages): inverse document frequencies included; the last row is the bias."""
    temperature: float


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams starting at each character (orders x characters) and where each text starts.

    Letters count in lower case; everything else counts as a space.
    """
    points, starts = hashed.codepoints([t.lower() for t in texts], ORDERS)
    points = np.where(hashed.is_letter(points), points, 32).astype(np.uint32)
    rows, mixed = [], np.zeros(len(points), np.uint32)
    for k in range(ORDERS):
        mixed = mixed * np.uint32(0x01000193)
        mixed[: len(points) - k] += points[k:] + np.uint32(k + 1)
        rows.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.stack(rows), starts


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Texts that hold each hashed n-gram, over all rows, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last, n = np.zeros(WIDTH + 1, np.int64), np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for _, some in hashed.text_chunks(batch[0]):
                all_grams, starts = grams(some)
                for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    own = all_grams[:, lo:hi].ravel()
                    index = np.arange(len(own))
                    last[own] = index  # one position of each n-gram wins
                    found[own[last[own] == index]] += 1
                n += len(some)
        found[WIDTH] = n
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["gram", "n"])

    counts = np.zeros(WIDTH + 1, np.int64)
    for row in texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts[:WIDTH], int(counts[WIDTH])


def sparse_grams(texts: DataFrame) -> DataFrame:
    """(lang, grams, shares) of each text, for learning."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in hashed.text_chunks(batch[1]):
                all_grams, starts = grams(some)
                found = [np.unique(all_grams[:, lo:hi], return_counts=True) for lo, hi in zip(starts, starts[1:])]
                yield pa.record_batch(
                    [batch[0].slice(first, len(some)),
                     pa.array([x.astype(np.uint16).tobytes() for x, _ in found], pa.binary()),
                     pa.array([(n / n.sum()).astype(np.float32).tobytes() for _, n in found], pa.binary())],
                    ["lang", "grams", "shares"],
                )

    return texts.select("lang", "text").mapInArrow(run, "lang string, grams binary, shares binary")


def train(labelled: DataFrame, sample: int = 800) -> LanguageModel:
    """Learn from all rows of (text, lang); rows with a NULL in either are left out.

    Weights are fitted on at most ``sample`` different texts of each language; one
    in five of them only fits the temperature.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts, n = document_frequencies(labelled)
    rarity = np.log((1 + n) / (1 + counts)) + 0.1
    rows = sparse_grams(hashed.sample_texts(labelled, "lang", sample)).collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.grams)))
    languages = sorted({r.lang for r in rows})
    examples = []
    for row in rows:
        at = np.frombuffer(row.grams, np.uint16).astype(np.int64)
        share = np.frombuffer(row.shares, np.float32) * rarity[at] * SCALE
        examples.append((at, share, np.array([float(row.lang == x) for x in languages])))
    if not examples:
        return LanguageModel([], np.zeros((WIDTH + 1, 0)), 1.0)
    kept = [x for i, x in enumerate(examples) if i % 5]
    weights = hashed.train_multinomial(kept or examples, WIDTH, len(languages))
    left = examples[::5]
    scores = np.stack([values @ weights[at] + weights[WIDTH] for at, values, _ in left])
    right = np.stack([shares for *_, shares in left]).astype(bool)
    losses = {t: -np.log(hashed.softmax(scores / t)[right] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    weights[:WIDTH] *= rarity[:, None] * SCALE
    return LanguageModel(languages, weights.astype(np.float32), float(min(losses, key=losses.get)))


def with_letters(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, t)) for t in texts], bool)


def languages(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    letters = with_letters(texts)
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    all_grams, starts = grams(texts)
    sums = sum(hashed.sums_by_text(model.weights[row], starts) for row in all_grams)
    scores = sums / (ORDERS * np.diff(starts))[:, None] + model.weights[WIDTH]
    chances = hashed.softmax(scores / model.temperature)
    best = np.where(letters, chances.argmax(axis=1), len(model.languages))
    return np.array([*model.languages, UNDETERMINED], object)[best], np.where(letters, chances.max(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row; ``score`` is the calibrated probability of the language.

    A text that is NULL or has no letter gets ``und`` and score 0; so does every
    text if the model knows no language.  Equal scores go to the first language by
    name.  Rows with NULL or repeated ids are kept as they are; other columns are
    not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in hashed.text_chunks(batch[1]):
                names, scores = languages(some, model)
                columns = [batch[0].slice(first, len(some)), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.record_batch(columns, ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_determined(docs: DataFrame) -> DataFrame:
    """The documents whose text has a language, by a model learned from the labelled ones among them.

    Without any labelled document, every text with a letter stays.
    """
    model = train(docs)
    if not model.languages:
        return hashed.keep_texts(docs, with_letters)
    return hashed.keep_texts(docs, lambda texts: languages(texts, model)[0] != UNDETERMINED)
