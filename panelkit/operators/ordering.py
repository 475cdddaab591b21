"""Distributed positions within groups: ranks, equal-size buckets and exact medians.

A window partitioned by a group moves the whole group into one task, which
breaks down when one group holds a large share of the rows.  Instead the rows
are range-partitioned and sorted by (group, order) across all tasks, each row
gets its index inside its sorted partition, and a small table of per-partition
group counts turns that index into the row's 1-based position in its group.
That table has at most (groups + partitions) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.storage import shared_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _eq_all(left: DataFrame, right: DataFrame, cols: list[str], right_prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"{right_prefix}{c}"]) for c in cols])


def positions_within(
    df: DataFrame,
    groups: list[str],
    order: list[Column | str],
    position: str = "position",
    size: str = "group_size",
) -> DataFrame:
    """Add each row's 1-based position within its group (by ``order``) and the group's size.

    Rows tied on every order column get consecutive positions in an arbitrary
    order.  The sorted, indexed rows are checkpointed to the shared folder so
    the counts and the rows come from the same partitioning.
    """
    shared_folder(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + order_cols
    sorted_rows = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    indexed = sorted_rows.select(
        *df.columns,
        F.shiftright("_mid", _ROW_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _ROW_BITS), _ROW_BITS)).alias("_row"),
    ).checkpoint(eager=True)

    stats = indexed.groupBy("_part", *groups).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    by_group = Window.partitionBy(*groups)
    before = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        F.col("_part").alias("_s_part"),
        *[F.col(g).alias(f"_s_{g}") for g in groups],
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    cond = (indexed["_part"] == stats["_s_part"]) & _eq_all(indexed, stats, groups, "_s_") if groups else (
        indexed["_part"] == stats["_s_part"]
    )
    joined = indexed.join(stats, cond, "inner")
    return joined.select(
        *[indexed[c] for c in df.columns],
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias(position),
        F.col("_n").alias(size),
    )


def equal_buckets(position: Column | str, size: Column | str, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position, like SQL ``ntile``.

    Sizes differ by at most one and the first ``size % buckets`` buckets hold
    the extra rows; with fewer rows than buckets, row i goes to bucket i.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(size) if isinstance(size, str) else size
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((p - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def exact_median(df: DataFrame, groups: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle values."""
    ranked = positions_within(df.select(*groups, value), groups, [value])
    lo = F.floor((F.col("group_size") + 1) / 2)
    hi = F.floor(F.col("group_size") / 2) + 1
    middle = ranked.filter((F.col("position") == lo) | (F.col("position") == hi))
    return middle.groupBy(*groups).agg(F.avg(value).alias(alias))
