"""Pointers: a few rows that name the current version of stored data and are replaced in one step.

Data is written to a new place first and the pointer moved last, so readers that
follow the pointer see all of the old data or all of the new.  A pointer has two
places, written in turn as one file each: while one is being replaced, the other
still holds the last complete state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

PLACES = 2
MOVE = "_move"


def read_pointer(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Rows of the last completed move; none if the pointer was never set."""
    try:
        found = spark.read.schema(f"{schema}, {MOVE} long").option("ignoreMissingFiles", True).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    rows = found.drop("place").collect()
    last = max((r[MOVE] for r in rows), default=None)
    return [r for r in rows if r[MOVE] == last]


def move_pointer(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Replace the pointer's rows (at least one, and few: they pass through the Spark driver)."""
    if not rows:
        raise ValueError("a pointer needs at least one row")
    before = read_pointer(spark, path, schema)
    move = before[0][MOVE] + 1 if before else 0
    moved: DataFrame = spark.createDataFrame([(*r, move) for r in rows], T.StructType.fromDDL(f"{schema}, {MOVE} long"))
    moved.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/place={move % PLACES}")
