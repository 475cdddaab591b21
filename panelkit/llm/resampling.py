"""Draw the documents that look most like a target corpus: importance resampling on hashed n-grams.

Both corpora are seen as bags of word n-grams, hashed into a fixed number of
buckets.  A bucket's gain is the logarithm of its share in the target over its
share in the documents; a document's weight is the sum of its n-grams' gains.
Adding Gumbel noise to the weights and taking the highest scores draws without
replacement, in proportion to the weights.

N-grams are found by one regular expression: separators are first collapsed to
single spaces, then overlapping matches, held to word borders by lookarounds,
give the spans of all n-grams that start at each word.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.ordering import positions_within
from panelkit.sources.storage import stored

#: Letters in lower case, digits and all characters beyond ASCII belong to words; the rest separates them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
NGRAMS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?( [^ ]++)?(?![^ ])")
#: Gains, weights and scores are whole thousandths.
SCALE = 1000


def text_ngrams(text: bytes) -> tuple[int, list[int]]:
    """Number of words of a UTF-8 text, and the CRC-32 of every run of one to three words, joined by spaces."""
    line = b" ".join(text.translate(WORD_BYTES).split())
    words, found = 0, []
    add = found.append
    for match in NGRAMS.finditer(line, overlapped=True):
        one, two, three = match.groups()
        words += 1
        mark = crc32(one)
        add(mark)
        if two:
            mark = crc32(two, mark)
            add(mark)
            if three:
                add(crc32(three, mark))
    return words, found


def _width(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def ngram_buckets(texts: DataFrame, buckets: int, text_col: str = "text") -> DataFrame:
    """The rows with ``n_words`` and ``ngrams`` (the buckets of all n-grams, packed) in place of the text; NULL has none."""
    at = texts.columns.index(text_col)
    names = [c for c in texts.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, packed = [], []
            for text in batch[at]:
                n, marks = text_ngrams(text.as_buffer().to_pybytes() if text.is_valid else b"")
                words.append(n)
                packed.append((np.array(marks, np.int64) % buckets).astype(_width(buckets)).tobytes())
            kept = [column for k, column in enumerate(batch.columns) if k != at]
            yield pa.record_batch([*kept, pa.array(words, pa.int64()), pa.array(packed, pa.binary())], [*names, "n_words", "ngrams"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != text_col)
    return texts.withColumn(text_col, F.col(text_col).cast("binary")).mapInArrow(
        run, ", ".join(filter(None, [kept, "n_words long, ngrams binary"]))
    )


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """N-grams in each bucket over all rows; every task sends one sum for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch[0]:
                counts += np.bincount(np.frombuffer(packed.as_buffer(), _width(buckets)), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = rows.select("ngrams").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log ratio of shares, target over documents, rounded down."""
    size = len(documents)
    all_documents, all_target = float(documents.sum() + size), float(target.sum() + size)
    ratios = ((t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(x)) for x in ratios], np.int64)


def noise(seed: int, name: object) -> int:
    """Thousandths of a document's Gumbel noise, fixed by the seed and its id."""
    drawn = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / (1 << 32))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns one row for each document: the id, ``n_features`` (its n-grams),
    ``weight``, ``score`` (weight plus noise) and ``rank``, from 1 for the highest
    score; NULL if it was not drawn.  Ties go to the smaller id.  NULL and wordless
    texts have weight zero and are never drawn, unless ``least_words`` is zero.  Rows
    with equal ids share their noise; a NULL id counts as the text ``None``.  Other
    columns of either table are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(ngram_buckets(rows, buckets), "ngrams")
    gains = bucket_gains(
        bucket_counts(rows, buckets), bucket_counts(ngram_buckets(target.select(F.col(text_col).alias("text")), buckets), buckets)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), _width(buckets)) for x in batch[2]]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            weights = np.fromiter((gains[x].sum() for x in found), np.int64, len(found))
            scores = weights + np.fromiter((noise(seed, x) for x in batch[0].to_pylist()), np.int64, len(found))
            yield pa.record_batch(
                [batch[0], batch[1], pa.array(sizes), pa.array(weights), pa.array(scores)],
                ["id", "n_words", "n_features", "weight", "score"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long, score long")
    scored = stored(scored, "scores")
    ranked = positions_within(scored.where(F.col("n_words") >= least_words), [], [F.desc("score"), F.asc("id")], "rank", "n")
    drawn = F.when(F.col("rank") <= F.floor(F.col("n") * percent / 100), F.col("rank")).alias("rank")
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["n_features", "weight", "score"]
    return ranked.select(F.col("id").alias(id_col), *columns, drawn).union(rest.select("id", *columns, "rank"))
