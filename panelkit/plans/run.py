"""Entry points of the study: each takes a Spark session and the folder of source tables.

These are the functions a scheduler calls.  Each returns a lazy DataFrame
(jobs that write also return what they read back from their outputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import completeness as C
from panelkit.plans import education as E
from panelkit.plans import layers as L
from panelkit.plans import maintenance as M
from panelkit.plans import study as S


def _src(spark: SparkSession, root: str) -> S.Sources:
    return S.Sources(spark, root)


# ---------------------------------------------------------------- bronze extracts


def bronze_population_extract(spark: SparkSession, root: str) -> DataFrame:
    return E.bronze_population(_src(spark, root))


def bronze_gdp_extract(spark: SparkSession, root: str) -> DataFrame:
    return E.bronze_gdp(_src(spark, root))


def bronze_spending_extract(spark: SparkSession, root: str) -> DataFrame:
    return E.bronze_spending(_src(spark, root))


def bronze_enrolment_sum(spark: SparkSession, root: str) -> DataFrame:
    return E.bronze_enrolment(_src(spark, root))


def bronze_scores_extract(spark: SparkSession, root: str) -> DataFrame:
    return E.bronze_scores(_src(spark, root))


def bronze_dropout_extract(spark: SparkSession, root: str) -> DataFrame:
    return E.bronze_dropout(_src(spark, root))


# ---------------------------------------------------------------- clean sources and ratios


def clean_population_spine(spark: SparkSession, root: str) -> DataFrame:
    return E.clean_population(_src(spark, root))


def municipality_name_dimension(spark: SparkSession, root: str) -> DataFrame:
    return E.name_dimension(_src(spark, root))


def clean_gdp(spark: SparkSession, root: str) -> DataFrame:
    return E.clean_gdp(_src(spark, root))


def clean_spending(spark: SparkSession, root: str) -> DataFrame:
    return E.clean_spending(_src(spark, root))


def clean_enrolment_sum(spark: SparkSession, root: str) -> DataFrame:
    return E.clean_enrolment(_src(spark, root))


def clean_scores_pivot(spark: SparkSession, root: str) -> DataFrame:
    return E.clean_scores(_src(spark, root))


def clean_dropout(spark: SparkSession, root: str) -> DataFrame:
    return E.clean_dropout(_src(spark, root))


def gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return E.gdp_per_capita(_src(spark, root))


def spending_per_student(spark: SparkSession, root: str) -> DataFrame:
    return E.spending_per_student(_src(spark, root))


# ---------------------------------------------------------------- panel and completeness


def silver_panel_rows(spark: SparkSession, root: str) -> DataFrame:
    """The silver panel computed in one plan, without writing it."""
    return E.silver_panel(_src(spark, root))


def panel_all_years(spark: SparkSession, root: str) -> DataFrame:
    return E.silver_panel(_src(spark, root), years=None)


def panel_completeness_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.label_panel(E.silver_panel(_src(spark, root)))


def gold_incomplete_cases(spark: SparkSession, root: str) -> DataFrame:
    return C.incomplete_cases(panel_completeness_labels(spark, root))


def gold_null_free_entities(spark: SparkSession, root: str) -> DataFrame:
    return C.null_free_entities(panel_completeness_labels(spark, root))


def gold_balanced_complete_cases(spark: SparkSession, root: str) -> DataFrame:
    return C.balanced_complete_cases(panel_completeness_labels(spark, root))


def gold_row_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    panel = E.silver_panel(_src(spark, root))
    return C.require_conserved(C.conservation_counts(panel, L.label_panel(panel)))


# ---------------------------------------------------------------- layer jobs


def raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return L.raw_snapshot(spark, root)


def bronze_ingestion(spark: SparkSession, root: str) -> DataFrame:
    return L.bronze_ingestion(spark, root)


def silver_panel(spark: SparkSession, root: str) -> DataFrame:
    return L.silver_job(spark, root)


def gold_split(spark: SparkSession, root: str) -> DataFrame:
    return L.gold_job(spark, root)


def panel_window_gold_split(spark: SparkSession, root: str) -> DataFrame:
    return L.gold_window_job(spark, root)


# ---------------------------------------------------------------- stored tables


def layered_publish(spark: SparkSession, root: str) -> DataFrame:
    return M.layered_publish(spark, root)


def silver_partitioned_by_year(spark: SparkSession, root: str) -> DataFrame:
    return M.silver_partitioned_by_year(spark, root)


def silver_year_refresh(spark: SparkSession, root: str) -> DataFrame:
    return M.silver_year_refresh(spark, root)


def population_revision_upsert(spark: SparkSession, root: str) -> DataFrame:
    return M.population_revision_upsert(spark, root)


def enrolment_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return M.enrolment_exact_dedup(spark, root)


def panel_change_capture(spark: SparkSession, root: str) -> DataFrame:
    return M.panel_change_capture(spark, root)
