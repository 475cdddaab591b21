"""The raw sources stored by municipality and year, so that panels are joined without moving their rows.

Each dated source becomes a table of the session's catalog, bucketed and sorted by
``id_municipio`` and ``ano``.  Rows of one municipality and year lie in buckets of the
same number in all tables.  Spark joins and sums such tables bucket by bucket; only the
small directory, which has no years, still travels.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.sources.storage import run_folder

KEYS = ("id_municipio", "ano")


def store_keyed(src: Mapping[str, DataFrame], folder: str, prefix: str = "keyed_", buckets: int | None = None) -> None:
    """Store the six dated sources whole under ``folder`` as catalog tables named ``{prefix}{source}``.

    Storing again replaces the tables.  All of them have the same number of ``buckets``: by default
    that of the session's shuffle partitions, so that one bucket fits a task as one partition does.
    Every bucket is written by one task, as one file.
    """
    for name in S.DATED_SOURCES:
        rows = src[name]
        number = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows.repartition(number, *KEYS).write.bucketBy(number, *KEYS).sortBy(*KEYS).mode("overwrite").option(
            "path", f"{folder.rstrip('/')}/{name}"
        ).saveAsTable(f"{prefix}{name}")


def keyed_sources(spark: SparkSession, directory: DataFrame, prefix: str = "keyed_") -> S.Sources:
    """The stored sources, with the municipality directory, for any of the panel's plans.

    They ask for merge joins: a broadcast would copy a table's rows to every executor.
    """
    stored = {name: spark.table(f"{prefix}{name}").hint("merge") for name in S.DATED_SOURCES}
    return S.Sources(tables={**stored, S.DIRECTORY: directory})


def panel_from_keyed_storage(spark: SparkSession, root: str, years: E.Years = S.STUDY_YEARS) -> DataFrame:
    """Store the sources by municipality and year, then build the silver panel from the stored tables."""
    src = S.Sources(spark, root)
    folder = run_folder(spark, "keyed-sources")
    prefix = f"keyed_{folder.rsplit('-', 1)[-1]}_"
    store_keyed(src, folder, prefix)
    return E.silver_panel(keyed_sources(spark, src[S.DIRECTORY], prefix), years)
