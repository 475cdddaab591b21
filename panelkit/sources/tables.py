"""Scans of the raw source tables.

A *root* is any Hadoop-compatible folder (local path, HDFS, object store) that
holds one Parquet dataset per table, named ``{table}.parquet``.  Scans are lazy:
Catalyst pushes year and label predicates and the column list down to the
Parquet reader, so a job reads only the row groups and columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of one table: every row and column, nothing cast or validated."""
    return spark.read.format(fmt).load(table_path(root, name, fmt))


def read_sources(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in names}
