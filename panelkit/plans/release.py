"""The whole study as one release: bronze, silver and gold tables that readers see change together.

Every run writes its nine tables into a folder of its own below ``releases/`` and
reads them back.  Only then does the store's pointer move to them.  A run that
fails at any step leaves the pointer, and so the last release, as it was.
Folders of earlier releases stay; let them expire in the storage.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.plans import education as E
from panelkit.plans import layers as L
from panelkit.plans import study as S
from panelkit.plans.quality import source_schema_check
from panelkit.sources.pointer import move_pointer, read_pointer
from panelkit.sources.sinks import layer_path, read_written, write_layer
from panelkit.sources.storage import run_folder

POINTER = "layer string, table_name string, row_count long, entities long, path string, fmt string, columns string"
REPORT = ["layer", "table_name", "row_count", "entities"]


def full_refresh(spark: SparkSession, root: str, store_root: str, years=S.STUDY_YEARS) -> DataFrame:
    """Check the sources, build all layers from them and publish them as the store's current release.

    Returns each published table's layer, name, rows and different non-NULL municipalities.
    """
    source_schema_check(spark, root)
    src = S.Sources(spark, root)
    folder = f"{store_root.rstrip('/')}/releases/{uuid.uuid4().hex}"
    written: list[tuple[str, str, str, T.StructType]] = []
    for name, table in L.bronze_tables(src, years).items():
        write_layer(table, folder, name, "bronze")
        written.append(("bronze", name, "parquet", table.schema))
    panel = E.silver_panel(src, years)
    silver = write_layer(panel, folder, L.SILVER_NAME, "silver")
    written.append(("silver", L.SILVER_NAME, "parquet", panel.schema))
    L.gold_split(spark, silver, f"{folder}/gold", years)
    written += [("gold", name, "csv", panel.schema) for name in (L.GOLD_COMPLETE, L.GOLD_INCOMPLETE)]

    counts = [
        read_written(spark, layer_path(folder, layer, name, fmt), fmt, schema).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(S.ENTITY).alias("entities")
        ).select(F.lit(name).alias("name"), "rows", "entities")
        for layer, name, fmt, schema in written
    ]
    found = {r["name"]: (r["rows"], r["entities"]) for r in reduce(DataFrame.unionByName, counts).collect()}
    rows = [(layer, name, *found[name], layer_path(folder, layer, name, fmt), fmt, schema.json())
            for layer, name, fmt, schema in written]
    move_pointer(spark, f"{store_root.rstrip('/')}/current", rows, POINTER)
    return spark.createDataFrame(rows, POINTER).select(*REPORT)


def read_release(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """All tables of the store's current release by name, whatever is being written meanwhile; empty before the first."""
    return {
        row.table_name: read_written(spark, row.path, row.fmt, T.StructType.fromJson(json.loads(row.columns)))
        for row in read_pointer(spark, f"{store_root.rstrip('/')}/current", POINTER)
    }


def full_refresh_release(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the study of a folder of source tables as one release."""
    return full_refresh(spark, root, store_root or run_folder(spark, "release"))
