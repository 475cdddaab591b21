"""Keyed history of a table: latest version per key, exact deduplication, change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order`` (NULL lowest), then by payload.

    Implemented as ``max(struct(order..., payload...))`` per key, so partial
    maxima are combined map-side and a hot key never gathers its rows in one task.
    """
    rest = [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def exact_distinct(df: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns; NULL equals NULL."""
    return df.dropDuplicates()


def multiset_difference(new: DataFrame, old: DataFrame, label: str = "change") -> DataFrame:
    """Rows of ``new`` not matched by a row of ``old`` (``added``) and vice versa (``removed``).

    Rows are compared as multisets over all columns with NULL equal to NULL: a
    row present twice in ``new`` and once in ``old`` yields one ``added`` row.
    One grouping does it: copies count 1 in ``new`` and -1 in ``old``.
    """
    cols = new.columns
    both = new.withColumn("_d", F.lit(1)).unionByName(old.withColumn("_d", F.lit(-1)))
    both = both.groupBy(*cols).agg(F.sum("_d").alias("_d"))
    changed = both.filter(F.col("_d") != 0).select(
        *cols,
        F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias(label),
        F.abs(F.col("_d")).alias("_k"),
    )
    # Repeat each changed row by its count difference.
    return changed.select(*cols, label, F.explode(F.array_repeat(F.lit(1), F.col("_k").cast("int"))).alias("_r")).drop(
        "_r"
    )
