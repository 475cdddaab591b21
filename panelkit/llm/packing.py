"""Shards of near equal bytes, tokens and rows by vector bin packing.

Documents with equal texts form a group.  Large groups are placed one by one; the
many small ones are first gathered into bundles by size class and hash, so the
number of things to place is bounded whatever the size of the corpus.  Each goes
to the shard where the dot product of its size vector with the shard's residual
capacity is highest, largest first, as long as the shard has room for its bytes.  Only a group that would fill a good part of a
shard by itself is split, by a hash of the document id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.token_store import word_ids
from panelkit.sources.storage import stored

#: A group is placed by itself if it holds more than one part in so many of all bytes, tokens or rows.
LARGE = 4096
#: Least bundles of small groups in each size class (a power of two of their texts' bytes), and for each shard.
BUNDLES = 64
BUNDLES_OF_SHARD = 4
#: A group of more bytes than a shard's capacity is split into so many pieces; there are fewer such groups than shards.
PIECES = 256
ROWS_IN_SLICE = 20_000
MEASURES = ("bytes", "tokens", "rows")


def token_counts(text: Column, tokenizer: str) -> Column:
    """Tokens of each text by a word-wise tokenizer (``WordIds``), given as its JSON text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in word_ids(tokenizer).encode(texts)], pa.int64())

    return count(text)


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item (items x measures, bytes first), largest need first.

    Of the shards with room for an item's bytes, it goes to the one with the greatest
    dot product with what is left of their capacity; without room in any, to the
    one with the most bytes left.  So bytes end up near equal whatever else is.
    """
    needs = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    left = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), np.int32)
    for i in np.argsort(-needs.max(axis=1), kind="stable"):
        room = left[:, 0] >= needs[i, 0]
        out[i] = np.argmax(np.where(room, left @ needs[i], -np.inf) if room.any() else left[:, 0])
        left[out[i]] -= needs[i]
    return out


def pack_shards(
    docs: DataFrame, shards: int, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) of every row.

    ``size`` is the text's UTF-8 bytes plus 1, ``shard`` counts from 0, and ``slot``
    numbers the rows of a shard without gaps.  The law is ``bytes``: shards are near
    equal in size, so ``grown_shard`` (for a stable assignment by key) is NULL.  NULL
    texts count as empty ones.  Tokens are those of ``tokenizer`` (see ``token_counts``);
    without one, words between blanks stand in for them.  Repeated rows stay repeated; NULL ids are one key.
    Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"),
        (token_counts(text, tokenizer) if tokenizer else words.cast("long")).alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash"),
    )
    rows = stored(rows, "document-sizes")
    sums = [F.sum(m).alias(m) for m in MEASURES]
    groups = rows.withColumn("each", F.col("bytes")).groupBy("hash", "text_crc32", "each").agg(*sums)
    totals = groups.agg(*[F.coalesce(F.sum(m), F.lit(0)) for m in MEASURES]).first()
    large = F.lit(False)
    for measure, total in zip(MEASURES, totals, strict=True):
        large = large | (F.col(measure) > F.lit(total / LARGE))
    bundles_of_class = max(BUNDLES, BUNDLES_OF_SHARD * shards)
    bundle = F.floor(F.log2("each")) * bundles_of_class + F.pmod("hash", F.lit(bundles_of_class))
    groups = groups.withColumn("large", large)
    alone = groups.where("large").orderBy("hash", "text_crc32", "each").collect()
    bundles = groups.where("NOT large").groupBy(bundle.alias("bundle")).agg(*sums).orderBy("bundle").collect()

    key = F.xxhash64(F.col("id"), F.lit(7))
    split = [row.hash for row in alone if row.bytes > totals[0] / shards]
    piece = F.pmod(key, F.lit(PIECES)).cast("int")
    pieces = rows.where(F.col("hash").isin(split)).groupBy("hash", "text_crc32", F.col("bytes").alias("each"), piece.alias("piece"))
    pieces = pieces.agg(*sums).orderBy("hash", "text_crc32", "each", "piece").collect() if split else []
    items, sizes = [], []
    for row in [*(r for r in alone if r.hash not in split), *pieces]:
        items.append((row.hash, row.text_crc32, row.each, row.piece if row.hash in split else None))
        sizes.append(np.array([row[m] for m in MEASURES], float))
    for row in bundles:
        items.append((None, None, row.bundle, None))
        sizes.append(np.array([row[m] for m in MEASURES], float))
    to = place(np.array(sizes).reshape(-1, len(MEASURES)), shards).tolist()
    placed = [(*item, shard) for item, shard in zip(items, to, strict=True)]
    single = spark.createDataFrame([p for p in placed if p[0] is not None], "hash long, text_crc32 long, bytes long, piece int, shard int")
    bundled = spark.createDataFrame([(p[2], p[4]) for p in placed if p[0] is None], "bundle long, bundle_shard int")

    # At most 3 * LARGE groups are large, so both tables of placements are bounded and can be broadcast.
    found = (
        rows.withColumn("piece", F.when(F.col("hash").isin(split), piece))
        .withColumn("bundle", F.floor(F.log2("bytes")) * bundles_of_class + F.pmod("hash", F.lit(bundles_of_class)))
        .alias("r")
        .join(F.broadcast(single.alias("s")), F.expr("r.hash = s.hash AND r.text_crc32 = s.text_crc32 AND r.bytes = s.bytes AND r.piece <=> s.piece"), "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .select("r.id", "r.bytes", "r.text_crc32", F.xxhash64("r.id", F.lit(7)).alias("key"), F.coalesce("shard", "bundle_shard").alias("shard"))
    )
    slices = max(1, int(totals[2]) // (shards * ROWS_IN_SLICE))
    found = found.withColumn("slice", F.pmod("key", F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    inside = Window.partitionBy("shard", "slice").orderBy("key", "id", "text_crc32")
    return (
        found.withColumn("at", F.row_number().over(inside))
        .join(starts, ["shard", "slice"])
        .select(
            F.col("id").alias(id_col),
            F.col("bytes").alias("size"),
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("at") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
