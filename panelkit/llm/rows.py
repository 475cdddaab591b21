"""Telling rows apart that may repeat or have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.storage import stored


def numbered(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """The stored rows with a column that tells each from all others, and that column's name, new to the table."""
    taken, name = {c.lower() for c in df.columns}, "_row"
    while name in taken:
        name += "_"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), job), name
