"""Slicing, validated aggregation and pivoting of long-form sources."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slice_rows(
    df: DataFrame,
    periods: Iterable[int] | None = None,
    equals: Mapping[str, str] | None = None,
    prefixes: Mapping[str, str] | None = None,
    period: str = "ano",
) -> DataFrame:
    """Keep rows of the given periods whose labels equal (or start with) exact texts.

    Labels are compared as whole strings: case, accents, Unicode form and blanks
    all matter.  ``periods=None`` keeps every period.  The predicates reach the
    Parquet scan as ``In``, ``EqualTo`` and ``StringStartsWith`` filters.
    """
    cond: Column | None = None

    def _and(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    if periods is not None:
        _and(F.col(period).isin([int(p) for p in periods]))
    for name, label in (equals or {}).items():
        _and(F.col(name) == F.lit(label))
    for name, prefix in (prefixes or {}).items():
        _and(F.col(name).startswith(prefix))
    return df if cond is None else df.filter(cond)


def sum_by(
    df: DataFrame,
    keys: list[str],
    value: str,
    rule: Callable[[Column], Column] | None = None,
    alias: str | None = None,
) -> DataFrame:
    """Sum ``rule(value)`` per key; a group with no valid value gives NULL, not 0.

    Partial sums are combined map-side before the shuffle, so a key that holds a
    large share of the rows ships one partial row per map task.
    """
    v = F.col(value) if rule is None else rule(F.col(value))
    return df.groupBy(*keys).agg(F.sum(v).alias(alias or value))


def pivot_max(
    df: DataFrame,
    keys: list[str],
    category: str,
    value: str,
    columns: Mapping[str, str],
    rule: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One column per category label holding the largest valid value of that label.

    Written as conditional maxima, which plans a single exchange.  A group whose
    rows carry only other labels still appears, with NULL columns.
    """
    v = F.col(value) if rule is None else rule(F.col(value))
    aggs = [F.max(F.when(F.col(category) == F.lit(label), v)).alias(out) for label, out in columns.items()]
    return df.groupBy(*keys).agg(*aggs)
