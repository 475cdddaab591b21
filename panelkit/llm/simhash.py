"""Near-duplicate documents by SimHash fingerprints, linked through shared ball points.

A fingerprint has 64 bits; a bit is set when more than half of the document's
word shingles have it set in their hash.  Two fingerprints at most ``distance``
bits apart always share a point that is at most half of that away from both.  So
every distinct fingerprint emits all points of its ball, points are shuffled into
buckets, and equal points link their fingerprints.  All fingerprints around
one point are within the distance of each other, so a chain of links per point
is enough and no group of copies is expanded into pairs.

The bits are dealt into groups, and a point's bucket is made of the groups'
parities.  A ball's points, few bits from its centre, then fall into few buckets.
So a fingerprint travels once to each of these, and the bucket's task makes the
points that belong there: some hundred bytes a fingerprint for thousands of points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components, spanning_links
from panelkit.llm.rows import numbered
from panelkit.sources.storage import stored

SEED = 42
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
MIX = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_AT_ONCE = 1 << 16
FINGERPRINTS_AT_ONCE = 1 << 16
FINGERPRINTS_IN_TASK = 200_000
POINTS_IN_BUCKET = 2_000_000


def fingerprint(text: bytes | None, words: int) -> int:
    """Fingerprint of a UTF-8 text: shingles of ``words`` words, or the whole text if it has fewer."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    spans = list(zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    counts = np.zeros(2048, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        some = spans[at : at + SHINGLES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in some), np.uint64, len(some))
        octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(octets.ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every row; NULL and blank texts have fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, words) for x in batch[1]]
            yield pa.record_batch([batch[0], pa.array(marks, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def ball(radius: int) -> np.ndarray:
    """Bit patterns with at most ``radius`` set bits."""
    bits = [1 << i for i in range(64)]
    return np.array([sum(x) for k in range(radius + 1) for x in combinations(bits, k)], np.uint64)


def parities(values: np.ndarray, groups: int) -> np.ndarray:
    """Parity of the set bits in each group (every ``groups``-th bit), as one number."""
    out = np.zeros(len(values), np.uint64)
    for group in range(groups):
        bits = np.uint64(sum(1 << i for i in range(group, 64, groups)))
        out |= (np.bitwise_count(values & bits).astype(np.uint64) & np.uint64(1)) << np.uint64(group)
    return out


def send_fingerprints(radius: int, groups: int):
    """Task function: distinct fingerprints in, one packed row for each bucket that holds points of their balls out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.unique(parities(ball(radius), groups))
        for batch in batches:
            values = batch[0].to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), FINGERPRINTS_AT_ONCE):
                some = values[at : at + FINGERPRINTS_AT_ONCE]
                to = (parities(some, groups)[:, None] ^ moves).ravel()
                order = np.argsort(to, kind="stable")
                cuts = np.flatnonzero(np.diff(to[order], prepend=to[order[:1]] + np.uint64(1)))
                packed = some[order // len(moves)]
                parts = [packed[lo:hi].tobytes() for lo, hi in pairwise([*cuts.tolist(), len(packed)])]
                yield pa.record_batch([pa.array(to[order][cuts].astype(np.int64)), pa.array(parts, pa.binary())], ["bucket", "fingerprints"])

    return run


def hashed_place(points: np.ndarray, places: int) -> np.ndarray:
    return ((points * MIX) >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)


def link_points(radius: int, groups: int):
    """Task function: the packed rows of one bucket in, links between fingerprints that share a point out."""

    def run(table: pa.Table) -> pa.Table:
        masks = ball(radius)
        moves = parities(masks, groups)
        sent = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["fingerprints"]])
        across = parities(sent, groups) ^ np.uint64(table["bucket"][0].as_py())
        points, owners = [], []
        for move in np.unique(across):
            near, flips = sent[across == move], masks[moves == move]
            points.append((near[:, None] ^ flips).ravel())
            owners.append(np.repeat(near, len(flips)))
        points, owners = np.concatenate(points), np.concatenate(owners)
        ordered = np.sort(points)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        # A bitmap of the shared points' hashes leaves few entries to sort together with their owners.
        seen = np.zeros(1 << 22, bool)
        seen[hashed_place(shared, 1 << 22)] = True
        kept = seen[hashed_place(points, 1 << 22)]
        points, owners = points[kept], owners[kept]
        order = np.argsort(points, kind="stable")
        points, owners = points[order], owners[order]
        same = points[1:] == points[:-1]
        a, b = owners[:-1][same], owners[1:][same]
        a, b = spanning_links(a.view(np.int64), b.view(np.int64))
        return pa.table({"a": a, "b": b})

    return run


def near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` (even) differing bits.

    Returns one row for each input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  NULL, empty and blank texts
    have fingerprint zero and are linked like any other.  Rows with a NULL id are
    kept; their group's smallest id is that of its other rows, or NULL if there
    are none.  Repeated rows stay repeated.  Other columns are not read.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    rows = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    radius = distance // 2
    count = nodes.count()
    # The number of buckets, a power of two, grows with the fingerprints, so that a bucket's points fit a task.
    groups = min(64, (count * len(ball(radius)) // POINTS_IN_BUCKET).bit_length())
    links = (
        nodes.select("fingerprint")
        .repartition(1 + count // FINGERPRINTS_IN_TASK)
        .mapInArrow(send_fingerprints(radius, groups), "bucket long, fingerprints binary")
        .groupBy("bucket")
        .applyInArrow(link_points(radius, groups), "a long, b long")
    )
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near-duplicates: of each group, a row with the smallest ``doc_id`` stays.

    Each row is a document of its own, also if its ``doc_id`` is NULL or repeated.  A
    row with a NULL ``doc_id`` stays only if its group has no other.
    """
    rows, number = numbered(docs, "documents")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", number)
    groups = near_duplicates(rows.select(order.alias("key"), "text"), id_col="key", **settings)
    kept = groups.where("key = component_id").select(f"key.{number}")
    return rows.join(kept, number, "left_semi").select(docs.columns)
