"""Assembling a panel: left joins of facts and dimensions onto a spine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_columns(fields) -> list:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]


def attach(
    spine: DataFrame,
    facts: list[DataFrame],
    keys: list[str],
    dimensions: list[tuple[DataFrame, list[str]]] | None = None,
) -> DataFrame:
    """Left-join facts (on ``keys``) and dimensions (on their own keys) onto a spine.

    Every spine row survives: no match gives NULLs and k matches give k rows.
    A NULL key matches nothing.  Spine rows with a NULL key therefore bypass
    the joins entirely and are unioned back with NULL attributes, so a large
    group of unkeyed rows never lands in one join partition.

    The fact joins share one key list, so after the first exchange the joined
    rows stay hash-partitioned on those keys and only the facts are shuffled.
    Adaptive execution turns joins with small sides into broadcasts at run time
    and splits skewed partitions.
    """
    dimensions = dimensions or []
    all_keys = list(dict.fromkeys(keys + [k for _, ks in dimensions for k in ks]))
    keyed_cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in all_keys])
    keyed = spine.filter(keyed_cond)
    unkeyed = spine.filter(~keyed_cond)

    joined = keyed
    added = []
    for fact in facts:
        joined = joined.join(fact, on=keys, how="left")
        added += [f for f in fact.schema.fields if f.name not in keys]
    for dim, dim_keys in dimensions:
        joined = joined.join(dim, on=dim_keys, how="left")
        added += [f for f in dim.schema.fields if f.name not in dim_keys]

    filled = unkeyed.select(*spine.columns, *_null_columns(added))
    return joined.unionByName(filled)
