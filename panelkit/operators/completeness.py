"""Completeness of an entity-by-period panel.

An entity is *incomplete* when any of its rows misses a required value (NULL,
or NaN in a double column), *complete* when it has none and spans exactly the
requested number of distinct periods, and *unbalanced* otherwise.  NULL entity
ids together form one entity.

The per-entity facts come from one grouped aggregation (partial aggregates
are combined before the shuffle, so a huge entity costs one row per map task)
and are joined back null-safely.  No key set is collected to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import is_missing

INCOMPLETE, COMPLETE, UNBALANCED = "incomplete", "complete", "unbalanced"
NULL_PARTS = 64


def any_missing(df: DataFrame, required: list[str]) -> Column:
    """True when any required column of the row is NULL or NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    tests = [is_missing(c, isinstance(types[c], (T.DoubleType, T.FloatType))) for c in required]
    return reduce(lambda a, b: a | b, tests)


def entity_facts(df: DataFrame, entity: str, period: str, required: list[str]) -> DataFrame:
    """Per entity: whether any row misses a required value, and its distinct periods."""
    return df.groupBy(entity).agg(
        F.max(any_missing(df, required).cast("int")).alias("_gaps"),
        F.count_distinct(period).alias("_periods"),
    )


def classify(
    df: DataFrame,
    entity: str,
    period: str,
    required: list[str],
    n_periods: int,
    label: str = "class",
) -> DataFrame:
    """Every row of ``df`` once, plus its entity's class.

    Rows with a NULL id are one entity, which is spread over ``NULL_PARTS`` join keys so
    that they don't meet in one partition.
    """
    cls = (
        F.when(F.col("_gaps") == 1, F.lit(INCOMPLETE))
        .when(F.col("_periods") == n_periods, F.lit(COMPLETE))
        .otherwise(F.lit(UNBALANCED))
    )
    parts = F.when(F.col(entity).isNull(), F.sequence(F.lit(0), F.lit(NULL_PARTS - 1))).otherwise(F.array(F.lit(0)))
    facts = entity_facts(df, entity, period, required)
    classes = facts.select(F.col(entity).alias("_entity"), F.explode(parts).alias("_with"), cls.alias(label))
    part = F.when(F.col(entity).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(NULL_PARTS)).cast("int")).otherwise(0)
    same = F.col(entity).eqNullSafe(F.col("_entity")) & (F.col("_part") == F.col("_with"))
    return df.withColumn("_part", part).join(classes, same, "left").select(*df.columns, label)


def rows_of(labelled: DataFrame, classes: tuple[str, ...], label: str = "class") -> DataFrame:
    """Rows of the given classes, without the label column."""
    return labelled.filter(F.col(label).isin(list(classes))).drop(label)


def incomplete_cases(labelled: DataFrame, label: str = "class") -> DataFrame:
    return rows_of(labelled, (INCOMPLETE,), label)


def null_free_entities(labelled: DataFrame, label: str = "class") -> DataFrame:
    return rows_of(labelled, (COMPLETE, UNBALANCED), label)


def balanced_complete_cases(labelled: DataFrame, label: str = "class") -> DataFrame:
    return rows_of(labelled, (COMPLETE,), label)


def conservation_counts(panel: DataFrame, labelled: DataFrame, label: str = "class") -> DataFrame:
    """One row: panel rows, incomplete, null-free and unbalanced rows, and whether rows are conserved.

    The panel's own count and the class counts come from separate scans, so a
    join that lost or multiplied rows would show as ``conserved = false``.
    """
    panel_rows = panel.select(F.lit("panel").alias("_src"), F.lit(None).cast("string").alias("_cls"))
    class_rows = labelled.select(F.lit("labelled").alias("_src"), F.col(label).alias("_cls"))
    both = panel_rows.unionByName(class_rows)
    counts = both.agg(
        F.count_if(F.col("_src") == "panel").alias("panel_rows"),
        F.count_if((F.col("_src") == "labelled") & (F.col("_cls") == INCOMPLETE)).alias("incomplete_rows"),
        F.count_if((F.col("_src") == "labelled") & (F.col("_cls") != INCOMPLETE)).alias("null_free_rows"),
        F.count_if((F.col("_src") == "labelled") & (F.col("_cls") == UNBALANCED)).alias("unbalanced_rows"),
    )
    return counts.withColumn(
        "conserved", F.col("incomplete_rows") + F.col("null_free_rows") == F.col("panel_rows")
    )


def require_conserved(counts: DataFrame) -> DataFrame:
    """Fail when the conservation check is false; otherwise return the one-row counts."""
    row = counts.first()
    if row is None or not row["conserved"]:
        raise AssertionError(f"panel rows are not conserved by the completeness split: {row}")
    return counts.sparkSession.createDataFrame([row], counts.schema)
