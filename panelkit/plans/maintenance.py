"""Keeping stored study tables current: layered publish, partitioned silver, year refresh,
population revisions and change capture.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.history import exact_distinct, latest_per_key, multiset_difference
from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.sources.sinks import check_format, read_written, write_layer, write_table
from panelkit.sources.storage import run_folder, shared_folder, stored
from panelkit.sources.tables import read_source


def layered_publish(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    table: str = S.SPENDING,
    name: str | None = None,
    layer: str = "bronze",
    fmt: str = "csv",
) -> DataFrame:
    """Publish a source table into ``{store_root}/{layer}/{name}.{fmt}`` and read it back."""
    check_format(fmt)
    store_root = store_root or run_folder(spark, "layered_publish")
    df = read_source(spark, root, table)
    path = write_layer(df, store_root, name or table, layer, fmt)
    return read_written(spark, path, fmt, schema=df.schema)


def _panel_schema() -> str:
    return S.PANEL_DDL


def write_partitioned_silver(spark: SparkSession, src, path: str, years=S.STUDY_YEARS) -> str:
    """Store the silver panel as one Parquet dataset partitioned by ``ano``."""
    return write_table(E.silver_panel(src, years), path, partition_by=[S.PERIOD])


def read_partitioned_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a year-partitioned panel; a year filter prunes to that year's folder."""
    return spark.read.schema(_panel_schema()).parquet(path).select(*S.PANEL_COLUMNS)


def silver_partitioned_by_year(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the year-partitioned panel and report the rows read back per partition."""
    path = path or f"{run_folder(spark, 'silver_by_year')}/silver_data.parquet"
    write_partitioned_silver(spark, S.Sources(spark, root), path)
    stored = read_partitioned_silver(spark, path)
    return stored.groupBy(S.PERIOD).agg(F.count(F.lit(1)).alias("row_count"))


def refresh_years(spark: SparkSession, src, path: str, years: list[int]) -> DataFrame:
    """Replace the stored rows of ``years`` with freshly computed panel rows; other years stay.

    Spark writes the new rows beside the stored ones and swaps them in when all are
    complete, so a failed refresh leaves every year as it was.  Only then are years
    cleared for which the sources no longer hold rows.  The year predicate reaches
    every source scan, so a refresh reads only those years.
    """
    years = sorted({int(y) for y in years})
    fresh = E.silver_panel(src, years)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(S.PERIOD).parquet(path)
    found = {r[0] for r in E.population_rows(src, years).select(S.PERIOD).distinct().collect()}
    for year in years:
        if year not in found:
            write_table(fresh.drop(S.PERIOD).limit(0), f"{path.rstrip('/')}/{S.PERIOD}={year}")
    return read_partitioned_silver(spark, path)


def silver_year_refresh(
    spark: SparkSession, root: str, path: str | None = None, years: tuple[int, ...] = (2019,)
) -> DataFrame:
    """Store silver by year, then refresh the chosen years from the current sources."""
    src = S.Sources(spark, root)
    if path is None:
        path = f"{run_folder(spark, 'silver_refresh')}/silver_data.parquet"
        write_partitioned_silver(spark, src, path)
    return refresh_years(spark, src, path, list(years))


# ---------------------------------------------------------------- population revisions

UPSERT_KEYS = ["id_municipio", "ano"]
UPSERT_COLUMNS = ["id_municipio", "ano", "sigla_uf", "populacao", "atualizado_em"]


def merge_population(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the stored rows: per (id, ano) the latest load wins.

    Ties on the load time go to the larger population (NULL lowest).  Merging
    is associative and idempotent, so batch order and repeats do not matter.
    """
    rows = batch.filter(F.col("id_municipio").isNotNull()).select(*UPSERT_COLUMNS)
    if stored is not None:
        rows = stored.select(*UPSERT_COLUMNS).unionByName(rows)
    merged = latest_per_key(rows, UPSERT_KEYS, ["atualizado_em", "populacao"], ["sigla_uf"])
    return merged.select(*UPSERT_COLUMNS)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows, or none where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def upsert_population(spark: SparkSession, table_path: str, batch: DataFrame, rejects_path: str) -> DataFrame:
    """Merge one batch into the table at ``table_path``, stored by year; NULL-id rows go to ``rejects_path``.

    Only the batch's years are read and replaced.  Spark writes them beside the
    stored ones and swaps them in when all are complete, so a failed write leaves
    the table as it was.  A rejected row is kept once, however often it arrives.
    """
    shared_folder(spark)
    rejected = batch.filter(F.col("id_municipio").isNull())
    known = read_or_empty(spark, rejects_path, batch.schema)
    write_table(rejected.subtract(known).checkpoint(), rejects_path, mode="append")
    schema = batch.select(*UPSERT_COLUMNS).schema
    years = [r[0] for r in batch.select("ano").distinct().collect()]
    touched = F.coalesce(F.col("ano").isin([y for y in years if y is not None]), F.lit(None in years))
    merged = merge_population(read_or_empty(spark, table_path, schema).filter(touched), batch).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano").parquet(table_path)
    return read_or_empty(spark, table_path, schema)


def population_revision_upsert(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Merge every population row into a keyed table, one load year per batch, latest year first."""
    base = base or run_folder(spark, "population_upsert")
    source = read_source(spark, root, S.POPULATION)
    load_year = F.year("atualizado_em")
    years = sorted((r[0] for r in source.select(load_year).distinct().collect()), reverse=True)
    table, rejects = f"{base}/populacao_latest.parquet", f"{base}/populacao_rejected.parquet"
    for y in years:
        upsert_population(spark, table, source.filter(load_year == y), rejects)
    return read_or_empty(spark, table, source.select(*UPSERT_COLUMNS).schema)


#: Long texts of the enrolment source that come from short lists: school networks and stages.
ENROLMENT_LABELS = ["rede", "etapa_ensino"]


def enrolment_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct enrolment row.

    Rows are moved to be compared, and few of them repeat.  On the way they carry a
    number in place of their labels.  The few pairs of labels are stored first, so that
    Catalyst knows their size and joins them without moving rows.
    """
    rows = read_source(spark, root, S.ENROLMENT)
    pairs = exact_distinct(rows.select(*ENROLMENT_LABELS)).withColumn("label", F.monotonically_increasing_id())
    labels = stored(pairs, "enrolment_labels")
    same_labels = [rows[name].eqNullSafe(labels[name]) for name in ENROLMENT_LABELS]
    numbered = rows.join(labels, same_labels).select(rows["*"], "label").drop(*ENROLMENT_LABELS)
    return exact_distinct(numbered).join(labels, "label").select(*rows.columns)


# ---------------------------------------------------------------- change capture

LOAD_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def loaded_before(src, cutoff: dt.datetime = LOAD_CUTOFF) -> S.Sources:
    """The sources as they stood at ``cutoff``: rows with a load time before it.

    Tables without load times (the directory, quality index and school
    indicators) are used whole.
    """
    stamp = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    dated = {}
    for name in S.PANEL_SOURCES:
        df = src[name]
        if "atualizado_em" in df.columns:
            dated[name] = df.filter(F.col("atualizado_em") < stamp)
    return src.replace(**dated)


def panel_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows added or removed between the cutoff snapshot and the current sources."""
    src = S.Sources(spark, root)
    old = E.silver_panel(loaded_before(src))
    new = E.silver_panel(src)
    return multiset_difference(new, old)
