"""Benchmark passages in documents, also loosely paraphrased, with their latent closeness.

One pass over all documents counts in how many passages each hashed word occurs
and sums the passages' word counts into a small random sketch (a sparse random
projection).  The sketch's singular vectors, after inverse document frequencies
are applied, give every word a place in a latent space.  A second pass looks up
the rarer words of the benchmark items.  A passage that shares enough words with
an item must hold some of those, so no match is missed.  Each such candidate is
confirmed on the words themselves: by its longest common subsequence with the
item, which for a loose paraphrase must come with the item's answer.  The latent
space tells how close a confirmed passage is to its item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import hashed
from panelkit.llm.rows import numbered
from panelkit.sources.storage import stored

BITS = 13
WIDTH = 1 << BITS
PASSAGE = 40
SKETCH = 96
DIMENSIONS = 48
ITEMS_AT_ONCE = 4000
TASKS_AT_ONCE = 512
#: Places of items' words that are compared at once, if no single word has more.
PLACES_AT_ONCE = 1 << 20
#: So many of an item's rarer words must stand together before a passage is compared (fewer for very short items).
TOGETHER = 6
ANSWER_WORDS = 5


@dataclass
class Items:
    """Benchmark items with the hashes of their words, and of their answers' words."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, numbers included, and the words before each text."""
    return hashed.word_hashes(texts, digits=True)


def features(hashes: np.ndarray) -> np.ndarray:
    return (hashes * hashed.MIX >> np.uint64(64 - BITS)).astype(np.int64)


def latent_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Latent vector of every hashed word (WIDTH x DIMENSIONS) and the passages that hold it, from all (text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, seen = np.zeros(SKETCH * WIDTH), np.zeros(WIDTH, np.int64)
        total = 0
        for batch in batches:
            for _, some in hashed.text_chunks(batch[0]):
                hashes, bounds = word_hashes(some)
                if not len(hashes):
                    continue
                words = features(hashes)
                place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
                starts = np.flatnonzero(place % PASSAGE == 0)
                passage = np.cumsum(place % PASSAGE == 0) - 1
                # A passage's own words choose its row and sign, so a task run again gives the same sums.
                draw = np.add.reduceat(hashes, starts) * hashed.MIX >> np.uint64(33)
                row, sign = (draw % np.uint64(SKETCH)).astype(np.int64), (draw >> np.uint64(20) & np.uint64(1)) * 2.0 - 1
                sketch += np.bincount(row[passage] * WIDTH + words, sign[passage], minlength=len(sketch))
                pairs = np.unique(passage * WIDTH + words)
                seen += np.bincount(pairs % WIDTH, minlength=WIDTH)
                total += len(starts)
        rows = np.concatenate([sketch.reshape(SKETCH, WIDTH), seen[None].astype(float), np.eye(1, WIDTH) * total])
        yield pa.record_batch(
            [pa.array(np.arange(len(rows))), pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())], ["row", "sums"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(WIDTH)
        for sums in table["sums"]:
            total += np.frombuffer(sums.as_buffer(), np.float32)
        return pa.table({"row": table["row"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    # Sums of some hundred tasks first, so no task gathers those of all.
    sums = docs.select("text").mapInArrow(run, "row long, sums binary")
    sums = sums.withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_AT_ONCE))
    sums = sums.groupBy("tasks", "row").applyInArrow(add, "row long, sums binary")
    sums = sums.groupBy("row").applyInArrow(add, "row long, sums binary")
    rows = {r.row: np.frombuffer(r.sums, np.float32).astype(np.float64) for r in sums.collect()}
    if not rows:
        return np.zeros((WIDTH, DIMENSIONS), np.float32), np.zeros(WIDTH)
    sketch = np.stack([rows[i] for i in range(SKETCH)])
    rarity = np.log((1 + rows[SKETCH + 1][0]) / (1 + rows[SKETCH]))
    weighted = sketch * rarity
    values, left = np.linalg.eigh(weighted @ weighted.T)
    values, left = values[::-1][:DIMENSIONS], left[:, ::-1][:, :DIMENSIONS]
    right = weighted.T @ (left / np.maximum(values, 1e-9 * max(values[0], 1e-300)))
    # Directions of equal weight and words of equal length keep the few common words from filling
    # every window's vector; taking off the mean word makes unrelated windows orthogonal.
    right *= (rarity / np.maximum(np.linalg.norm(right, axis=1), 1e-300))[:, None]
    share = rows[SKETCH] / max(rows[SKETCH].sum(), 1)
    return (right - share @ right).astype(np.float32), rows[SKETCH]


def word_places(item: np.ndarray) -> dict[int, int]:
    """The places of each word of an item, as the bits of an integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], size: int, passage: np.ndarray) -> int:
    """Length of the longest common subsequence of a passage and an item of ``size`` words."""
    full = (1 << size) - 1
    row = full
    for word in passage.tolist():
        if match := places.get(word):
            row = (row + (row & match) | row & ~match) & full
    return size - row.bit_count()


def holds(passage: np.ndarray, answer: np.ndarray) -> bool:
    if not len(answer) or len(passage) < len(answer):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(passage, len(answer)) == answer).all(axis=1).any())


class RareWords:
    """Finds every passage that can share a part of an item's words, by the item's rarer words alone.

    A passage is half as long again as its item and starts at every fourth part of the
    item's length.  If the words left out of the index are fewer than those that
    must be shared, the passage has to hold the others: ``needed`` of them.
    """

    def __init__(self, items: Items, seen: np.ndarray, part: float):
        sizes = np.array([len(w) for w in items.words], np.int64)
        self.steps = np.maximum(1, sizes // 4)
        self.lengths = sizes + 2 * self.steps
        self.longest = int(self.lengths.max(initial=0))
        self.needed = np.ones(len(sizes), np.int64)
        words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, item in enumerate(items.words):
            different, times = np.unique(item, return_counts=True)
            order = np.argsort(seen[features(different)], kind="stable")
            shared = max(1, int(np.ceil(part * len(item) - 1e-9)))
            left_out = len(item) - np.cumsum(times[order])
            last = int(np.argmax(left_out <= shared - min(shared, TOGETHER)))
            self.needed[i] = shared - left_out[last]
            words.append(different[order[: last + 1]])
            owners.append(np.full(last + 1, i))
        words, owners = np.concatenate(words), np.concatenate(owners)
        order = np.argsort(words, kind="stable")
        self.items = owners[order]
        self.words, self.first, self.times = np.unique(words[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.words >> np.uint64(44)] = True

    def passages(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word in the text) of each passage that holds enough of an item's rarer words."""
        at = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        if not len(self.words) or not len(at):
            return
        word = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[word] == hashes[at]
        at, word = at[same], word[same]
        text = np.searchsorted(bounds, at, side="right") - 1
        # Texts are set so far apart that no passage reaches from one into the next.
        at = at + text * self.longest
        sums = np.concatenate([[0], np.cumsum(self.times[word])])
        low = 0
        while low < len(at):
            high = max(low + 1, int(np.searchsorted(sums, sums[low] + PLACES_AT_ONCE, side="right")) - 1)
            # What starts before the cut may end behind it.
            reach = int(np.searchsorted(at, at[high - 1] + self.longest))
            yield from self._together(at[low:reach], word[low:reach], bounds)
            low = high

    def _together(self, at: np.ndarray, word: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        times = self.times[word]
        inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item = self.items[np.repeat(self.first[word], times) + inside]
        span = int(bounds[-1]) + (len(bounds) + 1) * self.longest
        keys = np.sort(item * span + np.repeat(at, times))
        item = keys // span
        last = np.arange(len(keys)) + self.needed[item] - 1
        close = np.flatnonzero(last < len(keys))
        close = close[keys[last[close]] - keys[close] < self.lengths[item[close]]]
        item, first, last = item[close], keys[close] % span, keys[last[close]] % span
        begins = bounds[:-1] + np.arange(len(bounds) - 1) * self.longest
        text = np.searchsorted(begins, first, side="right") - 1
        first, last, step = first - begins[text], last - begins[text], self.steps[item]
        start = first // step
        found = [np.zeros(0, np.int64)]
        while len(start):
            fits = (start >= 0) & (start * step + self.lengths[item] > last)
            text, item, start, step, last = text[fits], item[fits], start[fits], step[fits], last[fits]
            found.append((text * len(self.steps) + item) * span + start * step)
            start = start - 1
        pairs, start = np.divmod(np.unique(np.concatenate(found)), span)
        text, item = np.divmod(pairs, len(self.steps))
        yield from zip(text.tolist(), item.tolist(), start.tolist(), strict=True)


def closeness(item: np.ndarray, passage: np.ndarray, latent: np.ndarray) -> float:
    """Highest latent cosine of an item and any stretch of the passage that is as long."""
    wanted = latent[features(item)].sum(axis=0, dtype=np.float64)
    sums = np.cumsum(np.concatenate([np.zeros((1, latent.shape[1])), latent[features(passage)]]), axis=0, dtype=np.float64)
    size = min(len(item), len(passage))
    stretches = sums[size:] - sums[: len(sums) - size]
    norms = np.linalg.norm(stretches, axis=1) * np.linalg.norm(wanted)
    return float((stretches @ wanted / np.maximum(norms, 1e-12)).max())


def search(docs: DataFrame, items: Items, latent: np.ndarray, seen: np.ndarray, same: float, loose: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWords(items, seen, min(same, loose))
        places = [word_places(w) for w in items.words]
        for batch in batches:
            found = []
            for first, some in hashed.text_chunks(batch[1]):
                hashes, bounds = word_hashes(some)
                for text, wanted, start in index.passages(hashes, bounds):
                    low = bounds[text] + start
                    passage = hashes[low : min(bounds[text + 1], low + index.lengths[wanted])]
                    own = items.words[wanted]
                    overlap = common_subsequence(places[wanted], len(own), passage) / len(own)
                    answered = overlap >= loose and holds(passage, items.answers[wanted])
                    if overlap >= same or answered:
                        found.append((first + text, wanted, closeness(own, passage, latent), overlap, answered))
            if found:
                texts, wanted, *rest = zip(*found, strict=True)
                columns = [batch[0].take(pa.array(texts)), pa.array([items.ids[i] for i in wanted], pa.int64())]
                yield pa.record_batch([*columns, *map(pa.array, rest)], ["id", "item_id", "cosine", "overlap", "answered"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, item_id long, cosine double, overlap double, answered boolean")


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    same: float = 0.75,
    loose: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: (id, item_id, cosine, overlap, answered), the best match of each pair.

    ``benchmark`` has (item_id, text) and may have ``answer``; without it, an item's
    last words count as its answer.  A passage, half as long again as the item, counts
    if the longest common subsequence covers ``same`` of the item's words, or ``loose``
    of them while the answer stands in the passage.  ``cosine`` is its latent closeness
    to the item and decides nothing.  Runs of letters and runs of digits are words; case
    and punctuation do not matter.  NULL texts and items without a word match nothing;
    rows with a NULL id are reported under it; repeated rows count once.  Other columns
    are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    latent, seen = latent_words(docs)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    benchmark = benchmark.select("item_id", "text", answer.cast("string").alias("answer")).where("text IS NOT NULL")
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words = [word_hashes([r.text])[0] for r in rows]
        answers = [word_hashes([r.answer])[0] if r.answer else w[-ANSWER_WORDS:] for r, w in zip(rows, words)]
        kept = [i for i, w in enumerate(words) if len(w)]
        items = Items([rows[i].item_id for i in kept], [words[i] for i in kept], [answers[i] for i in kept])
        part = search(docs, items, latent, seen, same, loose)
        found = part if found is None else found.union(part)
    best = F.max_by(F.struct("cosine", "overlap", "answered"), F.struct("overlap", "cosine")).alias("best")
    return found.groupBy("id", "item_id").agg(best).select(F.col("id").alias(id_col), "item_id", "best.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; each row is judged by its own text, whatever its ``doc_id``."""
    rows, number = numbered(docs, "documents")
    found = stored(benchmark_passages(rows, benchmark, id_col=number).select(number).distinct(), "benchmark-documents")
    return rows.join(found, number, "left_anti").select(docs.columns)
