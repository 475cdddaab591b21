"""SQL over the source tables: each table of a root folder is queried by its own name.

The tables are named by common table expressions around the query, so the
session's own views and tables stay as they are, even those of the same name.
They are lazy Parquet scans with the same predicate pushdown and column pruning
as the DataFrame jobs.  Parameters are bound with Spark's named markers
(``:year``) rather than pasted into the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.tables import table_path


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_source(
    spark: SparkSession,
    root: str,
    query: str,
    tables: Iterable[str],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Evaluate Spark SQL ``query`` over the named source tables of ``root``.

    ``args`` binds named parameter markers, e.g.
    ``sql_source(spark, root, "SELECT * FROM populacao WHERE ano = :year", ["populacao"], {"year": 2019})``.
    """
    named = ", ".join(f"{_quoted(t)} AS (SELECT * FROM parquet.{_quoted(table_path(root, t))})" for t in tables)
    return spark.sql(f"WITH {named} SELECT * FROM (\n{query}\n)", args=dict(args) if args else None)
