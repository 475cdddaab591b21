"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Candidates come from pivotal grams.  The bigrams of a word are ordered by rarity
over all words, and the three rarest form its prefix.  Of these, dynamic
programming picks the two disjoint ones with the least total frequency: its
pivots.  One edit spoils at most one pivot, so of two words that are one edit
apart, a pivot of the one whose prefix ends earlier stays whole and lies in the
prefix of the other, at the same distance from the start or from the end.

A whole pivot also says where the edit can be: before or behind it, and there in
the first or second half.  Outside that stretch the words are equal.  So pivots and
prefix grams are posted under a hash of the text outside each stretch, which keeps
the lists short, and the few pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.storage import stored

#: Runs of Latin letters; lower-casing leaves accented letters as they are.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
WORDS_HELD = 300_000
PREFIX = 3


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all whole texts: runs of Latin letters, A to Z in lower case.  NULL texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch[0]:
                if text.is_valid:
                    counts.update(LETTERS.findall(text.as_py().translate(LOWER)))
                    if len(counts) > WORDS_HELD:
                        yield packed()
                        counts.clear()
        yield packed()

    return docs.select(F.col(text_col)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rarest_disjoint(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two bigrams that share no letter and have the least total weight, from (position, weight).

    Goes through the bigrams by position and keeps the lightest one so far that
    ends before the current one begins.
    """
    grams = sorted(grams)
    best, pair, lightest, done = None, (0, 0), None, 0
    for position, weight in grams:
        while grams[done][0] + 2 <= position:
            if lightest is None or grams[done][1] < lightest[1]:
                lightest = grams[done]
            done += 1
        if lightest and (best is None or lightest[1] + weight < best):
            best, pair = lightest[1] + weight, (lightest[0], position)
    return pair


def _outside(left: str, right: str, size: int) -> int:
    """Hash of the text on both sides of a stretch, with the length of the posted word."""
    return xxhash.xxh64_intdigest(f"{left} {right}", size) - (1 << 63)


def posted_grams(word: str, places: list[int]) -> set[int]:
    """Keys under which a word's prefix grams are posted: one for each stretch that may hold the edit."""
    size, keys = len(word), set()
    for at in places:
        behind = (at + 2 + size) // 2
        for low, high in ((0, at // 2), (at // 2, at), (at + 2, behind), (behind, size)):
            keys.add(_outside(word[:low], word[high:], size))
    return keys


def sought_pivots(word: str, pivots: tuple[int, int]) -> set[int]:
    """Keys under which words one edit away from this one hold one of its pivots."""
    keys = set()
    for pivot in pivots:
        for size in (len(word) - 1, len(word), len(word) + 1):
            longer = size - len(word)
            moved = pivot + longer  # the pivot's place in the other word if the edit lies before it
            behind = (pivot + 2 + size) // 2
            before = moved // 2
            for low, high in ((0, before), (before, moved), (pivot + 2, behind), (behind, size)):
                if low >= 0 and high - longer >= low:
                    keys.add(_outside(word[:low], word[high - longer :], size))
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: (word, near, near_n).

    ``words`` has unique words of at least four letters (``word``) and their counts
    (``n``).  The table of bigrams that each task receives has at most one row for
    each pair of letters in use.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
                         .alias("gram")).groupBy("gram").count()
    ranks = {gram: (rank, n) for rank, (gram, n) in enumerate(sorted(grams.collect(), key=lambda r: (r[1], r[0])))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                last, posted, sought = [], [], []
                for word in some[0].to_pylist():
                    found = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
                    order = sorted(range(len(found)), key=found.__getitem__)[:PREFIX]
                    last.append(found[order[-1]][0])
                    # A bigram that ends the prefix may occur again: all its places belong to the prefix.
                    posted.append(list(posted_grams(word, [i for i, (rank, _) in enumerate(found) if rank <= last[-1]])))
                    sought.append(list(sought_pivots(word, rarest_disjoint([(i, found[i][1]) for i in order]))))
                yield pa.record_batch(
                    [some[0], some[1], pa.array(last, pa.int32()), pa.array(posted, pa.list_(pa.int64())),
                     pa.array(sought, pa.list_(pa.int64()))],
                    ["word", "n", "last", "posted", "sought"],
                )

    keyed = words.select("word", "n").mapInArrow(run, "word string, n long, last int, posted array<long>, sought array<long>")
    keyed = stored(keyed, "pivots")
    left = keyed.select(F.explode("sought").alias("key"), F.struct("word", "n").alias("a"), F.col("last").alias("a_last"))
    right = keyed.select(F.explode("posted").alias("key"), F.struct("word", "n").alias("b"), F.col("last").alias("b_last"))
    met = left.join(right, "key").where(
        (F.col("a_last") <= F.col("b_last")) & (F.col("a.word") != F.col("b.word"))
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return met.select(both).select(
        F.col("pair.a.word").alias("word"), F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n")
    ).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word until there is none: (word, root) for every word that has a form.

    Every step doubles the distance looked ahead, so few rounds follow even long chains.
    """
    rows = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = rows.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(rows.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "forms")
        rows = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return rows


def group_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2, text_col: str = "text") -> DataFrame:
    """Spelling variants among all words of the texts that are long and frequent enough.

    Returns one row for each word: ``form``, the most frequent word one edit away (the
    first in code-point order among equals) if it is at least ``ratio`` times as
    frequent; ``root``, where following the forms ends, or the word itself; the
    counts ``n`` and ``form_n``; and ``n_near``, the number of words one edit away.
    ``least_letters`` is at least 4, so that every word has two disjoint bigrams
    among its three rarest.  NULL texts have no words; other columns are not read.
    """
    if least_letters < 4:
        raise ValueError("least_letters must be at least 4")
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = stored(word_counts(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    found = words.join(near, "word", "left")
    follows = -F.col("best.order") >= ratio * F.col("n")
    forms = stored(found.select(
        "word", F.when(follows, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.order")).alias("form_n"),
    ), "forms")
    rooted = forms.join(last_forms(forms), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
