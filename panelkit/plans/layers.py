"""The study's layer jobs: raw snapshot, bronze extracts, silver panel, gold split.

Each job writes whole tables with Spark's writers and returns a small
DataFrame that reads the written output back (a manifest of row counts, the
stored panel, or the gold counts), so a caller sees what was actually stored.
Destinations default to a fresh run folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import completeness as C
from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.sources.sinks import check_format, layer_path, publish, read_written, write_table
from panelkit.sources.storage import run_folder

# Output names of the raw snapshot, in the order of DATED_SOURCES.
RAW_NAMES = {
    S.POPULATION: "df_pop",
    S.GDP: "df_pib",
    S.SPENDING: "df_gastos_func",
    S.ENROLMENT: "df_ensino_serie",
    S.SCORES: "df_inep_ideb",
    S.DROPOUT: "df_indic_educ",
}

# Output names of the bronze extracts.
BRONZE_NAMES = (
    "bronze_df_pop",
    "bronze_df_pib",
    "bronze_df_gastos_educ",
    "bronze_df_matriculas",
    "bronze_df_ideb",
    "bronze_df_abandono",
)

SILVER_NAME = "silver_data"
GOLD_COMPLETE = "gold_data_complete_cases"
GOLD_INCOMPLETE = "gold_data_incomplete_cases"


def _manifest(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet", schemas=None) -> DataFrame:
    """One row per written table: its name and the rows it holds when read back."""
    parts = [
        read_written(spark, path, fmt, (schemas or {}).get(name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Copy the six dated sources whole into ``{out_root}/raw`` as Parquet; return the manifest."""
    out_root = out_root or run_folder(spark, "raw_snapshot")
    src = S.Sources(spark, root)
    written = publish({RAW_NAMES[n]: src[n] for n in S.DATED_SOURCES}, folder=f"{out_root}/raw")
    return _manifest(spark, {name: paths[0] for name, paths in written.items()})


def bronze_tables(src, years=S.STUDY_YEARS) -> dict[str, DataFrame]:
    extracts = (
        E.bronze_population,
        E.bronze_gdp,
        E.bronze_spending,
        E.bronze_enrolment,
        E.bronze_scores,
        E.bronze_dropout,
    )
    return {name: fn(src, years) for name, fn in zip(BRONZE_NAMES, extracts)}


def bronze_ingestion(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    store_root: str | None = None,
    fmt: str = "parquet",
    years=S.STUDY_YEARS,
) -> DataFrame:
    """Write the six bronze extracts to a local folder and to ``bronze/`` of a store root."""
    check_format(fmt)
    base = None if folder and store_root else run_folder(spark, "bronze")
    folder = folder or f"{base}/local"
    store_root = store_root or f"{base}/store"
    tables = bronze_tables(S.Sources(spark, root), years)
    written = publish(tables, folder=folder, store_root=store_root, layer="bronze", fmt=fmt)
    schemas = {n: df.schema for n, df in tables.items()}
    return _manifest(spark, {name: paths[1] for name, paths in written.items()}, fmt, schemas)


def write_silver(
    spark: SparkSession,
    src,
    folder: str,
    store_root: str | None = None,
    years=S.STUDY_YEARS,
    partition_by: list[str] | None = None,
) -> str:
    """Build the silver panel and write it as ``{folder}/silver_data.parquet`` (and to the store)."""
    panel = E.silver_panel(src, years)
    path = write_table(panel, f"{folder.rstrip('/')}/{SILVER_NAME}.parquet", partition_by=partition_by)
    if store_root is not None:
        write_table(read_written(spark, path), layer_path(store_root, "silver", SILVER_NAME), partition_by=partition_by)
    return path


def silver_job(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    store_root: str | None = None,
    years=S.STUDY_YEARS,
) -> DataFrame:
    """Publish ``silver_data`` to the silver folder and the store; return the stored panel."""
    base = None if folder and store_root else run_folder(spark, "silver")
    folder = folder or f"{base}/silver"
    store_root = store_root or f"{base}/store"
    path = write_silver(spark, S.Sources(spark, root), folder, store_root, years)
    return read_written(spark, path)


def label_panel(panel: DataFrame, years=S.STUDY_YEARS) -> DataFrame:
    return C.classify(panel, S.ENTITY, S.PERIOD, list(S.REQUIRED_COLUMNS), len(tuple(years)))


def gold_split(
    spark: SparkSession,
    silver_path: str,
    gold_folder: str,
    years=S.STUDY_YEARS,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Split a stored silver panel into incomplete and balanced complete municipalities.

    Writes ``gold_data_incomplete_cases`` and ``gold_data_complete_cases`` as CSV
    with a header (in one folder per value of ``partition_by`` when given) and
    returns four counts read from the written files: one row, or one row per
    value of the partition columns.  The run fails before writing when the split
    does not conserve panel rows.
    """
    by = list(partition_by or [])
    panel = read_written(spark, silver_path).withColumn(S.PERIOD, F.col(S.PERIOD).cast("bigint")).select(
        *S.PANEL_COLUMNS
    )
    labelled = label_panel(panel, years).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        C.require_conserved(C.conservation_counts(panel, labelled))
        paths = {
            GOLD_INCOMPLETE: write_table(
                C.incomplete_cases(labelled), f"{gold_folder}/{GOLD_INCOMPLETE}.csv", "csv", by or None
            ),
            GOLD_COMPLETE: write_table(
                C.balanced_complete_cases(labelled), f"{gold_folder}/{GOLD_COMPLETE}.csv", "csv", by or None
            ),
        }
    finally:
        labelled.unpersist()
    schema = panel.schema
    complete = read_written(spark, paths[GOLD_COMPLETE], "csv", schema).select(
        *by, "id_municipio", F.lit(True).alias("_c")
    )
    incomplete = read_written(spark, paths[GOLD_INCOMPLETE], "csv", schema).select(
        *by, "id_municipio", F.lit(False).alias("_c")
    )
    both = complete.unionByName(incomplete)
    return (both.groupBy(*by) if by else both).agg(
        F.count_if(F.col("_c")).alias("complete_rows"),
        F.count_distinct(F.when(F.col("_c"), F.col("id_municipio"))).alias("complete_entities"),
        F.count_if(~F.col("_c")).alias("incomplete_rows"),
        F.count_distinct(F.when(~F.col("_c"), F.col("id_municipio"))).alias("incomplete_entities"),
    )


def gold_job(spark: SparkSession, root: str, out_root: str | None = None, years=S.STUDY_YEARS) -> DataFrame:
    """Silver then gold: store the panel, then split the stored panel into the two gold CSVs."""
    out_root = out_root or run_folder(spark, "gold")
    silver_path = write_silver(spark, S.Sources(spark, root), f"{out_root}/silver", years=years)
    return gold_split(spark, silver_path, f"{out_root}/gold", years)


def common_years(src) -> tuple[int, ...]:
    """Years in which every panel source holds rows of its slice: the widest window a balanced panel can span.

    Each side is reduced to its distinct years first (combined map-side), so
    the intersection joins a few rows per source instead of shuffling every
    row by year, and only a handful of years reach the Spark driver.
    """
    slices = (E.population_rows, E.gdp_rows, E.spending_rows, E.enrolment_rows, E.score_rows, E.dropout_rows)
    years = reduce(DataFrame.intersect, [fn(src, None).select(S.PERIOD).distinct() for fn in slices])
    return tuple(sorted(int(r[0]) for r in years.collect() if r[0] is not None))


def gold_window_job(spark: SparkSession, root: str, years=None, out_root: str | None = None) -> DataFrame:
    """Silver and gold over a window of years, both stored in one folder per year.

    ``years=None`` takes every year in which all panel sources hold rows (the
    quality index, for one, is published every other year).  A municipality is
    balanced when it is null-free and present in every year of the window.  The
    gold CSVs are partitioned by ``ano``, so a reader of one year opens only
    that year's files; the result holds the four counts per year, read back
    from the written files.
    """
    src = S.Sources(spark, root)
    years = tuple(sorted({int(y) for y in years})) if years is not None else common_years(src)
    out_root = out_root or run_folder(spark, "gold_window")
    silver_path = write_silver(spark, src, f"{out_root}/silver", years=years, partition_by=[S.PERIOD])
    return gold_split(spark, silver_path, f"{out_root}/gold", years, partition_by=[S.PERIOD])
