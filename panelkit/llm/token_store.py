"""Token ids stored as wavelet matrices: a compressed form that can be read and searched.

A shard holds the ids of consecutive documents.  Its matrix keeps one bit-plane
per id bit, highest first; below a plane, ids with a zero bit come before those
with a one.  Counts of ones before every 512th bit make rank queries take one
step per plane, so single tokens can be read, counted and located without
unpacking the shard.

The store is a Parquet dataset with one row per shard (``matrix`` is the binary
form of the matrix), written by Spark's own writer to any storage it reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 512
#: Small enough for a processor's cache, which building and unpacking depend on.
TOKENS_IN_SHARD = 1 << 18
#: Words in a worker's newer memory; the older one holds no more.
WORDS_REMEMBERED = 400_000
#: Bytes of text that are split into words at once.
BYTES_IN_SLICE = 1 << 23
NOTHING = pa.scalar(b"", pa.large_binary())


class WaveletMatrix:
    """Ids 0..2^bits - 1 in order, with ``access``, ``rank``, ``count`` and ``select``."""

    def __init__(self, size: int, planes: np.ndarray, zeros: np.ndarray, ranks: np.ndarray):
        self.size, self.planes, self.zeros, self.ranks = size, planes, zeros, ranks
        self.bits = len(planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-len(ids) // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((bits, width), np.uint8), np.zeros(bits, np.int64)
        for level in range(bits):
            ones = (ids >> (bits - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            left = ids.take(np.flatnonzero(~ones))  # faster than selecting by a mask of random bits
            zeros[level] = len(left)
            ids = np.concatenate([left, ids.take(np.flatnonzero(ones))])
        in_block = np.bitwise_count(planes.view(np.uint64)).reshape(bits, -1, BLOCK // 64).sum(axis=2, dtype=np.uint32)
        ranks = np.cumsum(in_block, axis=1, dtype=np.uint32) - in_block
        return cls(len(planes[0]) and int(zeros[0] + in_block[0].sum()), planes, zeros, ranks)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.bits, *self.zeros], "<i8")
        return head.tobytes() + self.ranks.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, bits = (int(x) for x in np.frombuffer(data, "<i8", 2))
        blocks, at = -(-size // BLOCK), 16 + 8 * bits
        zeros = np.frombuffer(data, "<i8", bits, 16)
        ranks = np.frombuffer(data, "<u4", bits * blocks, at).reshape(bits, blocks)
        planes = np.frombuffer(data, np.uint8, offset=at + 4 * bits * blocks).reshape(bits, blocks * BLOCK // 8)
        return cls(size, planes, zeros, ranks)

    def ids(self) -> np.ndarray:
        """All ids in order, unpacked from the lowest plane upwards."""
        below = np.zeros(self.size, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            here = np.empty_like(below)
            here[np.flatnonzero(~ones)] = below[: self.zeros[level]]
            here[np.flatnonzero(ones)] = below[self.zeros[level] :] | (1 << (self.bits - 1 - level))
            below = here
        return below

    def _ones(self, level: int, at: int) -> int:
        """Set bits before position ``at`` of a plane."""
        block = min(at // BLOCK, self.ranks.shape[1] - 1)
        part = np.unpackbits(self.planes[level, block * BLOCK // 8 : -(-at // 8)], bitorder="little")
        return int(self.ranks[level, block]) + int(part[: at - block * BLOCK].sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level in range(self.bits):
            ones, one = self._ones(level, at), self.planes[level, at // 8] >> (at % 8) & 1
            at = int(self.zeros[level]) + ones if one else at - ones
            value = value << 1 | int(one)
        return value

    def _range(self, token: int, until: int) -> tuple[int, int]:
        low, high = 0, until
        for level in range(self.bits):
            a, b = self._ones(level, low), self._ones(level, high)
            if token >> (self.bits - 1 - level) & 1:
                low, high = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, until: int) -> int:
        """Occurrences of an id before a position."""
        if token >> self.bits or not self.size:
            return 0
        low, high = self._range(token, until)
        return high - low

    def count(self, token: int) -> int:
        return self.rank(token, self.size)

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of an id."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.rank(token, middle) <= k else (low, middle)
        return low


class Remembered(dict):
    """Ids of words as little-endian bytes, each word encoded once.

    When the memory is full, the words met since it was last full stay within reach.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def ids(self, words: pa.Array) -> pa.Array:
        """Ids of every word; each distinct one is looked up once."""
        if len(self) > WORDS_REMEMBERED:
            self.older = dict(self)
            self.clear()
        coded = words.dictionary_encode()
        found = map(self.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        return pa.array(list(found), pa.large_binary()).take(coded.indices)


class WordIds:
    """Ids of texts by a tokenizer that drops white space and never joins words.

    Plain Latin words and the marks behind them go to the model by themselves; all
    other words pass through the whole tokenizer.  Texts are split and put together
    again as Arrow columns, so Python only sees the distinct words of a slice.
    """

    PLAIN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[.,!?;:|*%$#&]*)$"
    #: Character that stands for each byte in byte-level vocabularies: printable ones for themselves.
    SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.packed = [struct.pack("<I", i) for i in range(1 + max(self.tokenizer.get_vocab().values()))]
        hidden = [b for b in range(256) if b not in self.SHOWN]
        self.letters = {b: b for b in self.SHOWN} | {b: 256 + i for i, b in enumerate(hidden)}
        self.parts, self.others = Remembered(self._part), Remembered(self._other)

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        packed = self.packed
        return b"".join([packed[token.id] for token in self.model.tokenize(shown)])

    def _other(self, word: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _slice(self, texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        plain = pc.extract_regex(coded.dictionary, self.PLAIN)
        stems, marks = (plain.field(i).fill_null("") for i in range(2))
        ids = pc.binary_join_element_wise(self.parts.ids(pc.utf8_lower(stems)), self.parts.ids(marks), NOTHING)
        other = plain.is_null()
        ids = pc.replace_with_mask(ids, other, self.others.ids(coded.dictionary.filter(other)))
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), NOTHING)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian bytes, none for NULL."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(ends // BYTES_IN_SLICE)) + 1).tolist()
        for start, stop in pairwise([0, *cuts, len(texts)]):
            yield from self._slice(texts[start:stop]).to_pylist()


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """A tokenizer's words, kept for the next task of the same worker."""
    return WordIds(tokenizer)


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each and store the ids in ascending order of the document id.

    ``tokenizer`` is the JSON text of a word-wise tokenizer (``WordIds``).  NULL and
    empty texts hold the end id alone; NULL ids come first; rows with the same id
    are ordered by their text's hash.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part, held, parts, names, lengths = TaskContext.get().partitionId(), 0, [], [], []
        shard = 0

        def packed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4")).to_bytes()
            row = {"part": part, "shard": shard, "ids": names, "lengths": lengths, "matrix": matrix}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = pa.schema(
                {"part": pa.int32(), "shard": pa.int64(), "ids": pa.list_(batch[0].type),
                 "lengths": pa.list_(pa.int64()), "matrix": pa.binary()}
            )
            for name, ids in zip(batch[0].to_pylist(), words.encode(batch[1]), strict=True):
                parts.append(ids + end)
                names.append(name)
                lengths.append(len(parts[-1]) // 4)
                held += lengths[-1]
                if held >= TOKENS_IN_SHARD:
                    yield packed()
                    held, parts, names, lengths, shard = 0, [], [], [], shard + 1
        if parts:
            yield packed()

    kind = docs.schema[id_col].dataType.simpleString()
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"part int, shard long, ids array<{kind}>, lengths array<long>, matrix binary"
    ).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a token store: id, ``start`` (ids stored before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids, unpacked from the stored matrix, as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, names, lengths, matrix = (column[row] for column in batch.columns)
                ids = WaveletMatrix.from_bytes(matrix.as_buffer()).ids().astype("<u4")
                counts = lengths.values.to_numpy()
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), pa.array([shard.as_py()] * len(ends), pa.int64()),
                     names.values, pa.array(ends - counts), lengths.values, pa.array(sums, pa.int64())],
                    ["part", "shard", "id", "offset", "n_tokens", "ids_crc32"],
                )

    rows = shards.select("part", "shard", "ids", "lengths", "matrix").mapInArrow(
        run, f"part int, shard long, id {kind}, offset long, n_tokens long, ids_crc32 long"
    )
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = shards.select("part", "shard", size.alias("size"))
    # Totals of whole parts first, so the running sum over all of the store has one row per written part.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("shard_start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(parts, "part")
    return rows.join(starts, ["part", "shard"]).select(
        F.col("id").alias(id_col),
        (F.col("part_start") + F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """Occurrences of one id in a whole store, read from the matrices' rank counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix.from_bytes(x.as_buffer()).count(token) for x in batch[0]]
            yield pa.record_batch([pa.array(found, pa.int64())], ["n"])

    counts = spark.read.parquet(path).select("matrix").mapInArrow(run, "n long")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
