"""Data-quality reports over the study's sources and panel.

They answer the questions a maintainer asks before trusting a panel: which
rows arrived late, which values validation nulls and why, which keys repeat
or never reach the spine, which labels are near-misses of a slice label, and
whether the sources still have the expected columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import fold_text, is_missing
from panelkit.operators.completeness import any_missing
from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.sources.sinks import read_written, write_table
from panelkit.sources.storage import run_folder
from panelkit.sources.tables import read_source

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _src(spark: SparkSession, root: str) -> S.Sources:
    return S.Sources(spark, root)


# ---------------------------------------------------------------- load times and coverage

LOADED_SOURCES = (S.POPULATION, S.GDP, S.SPENDING, S.ENROLMENT)


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and year, and those loaded on or after 1 January of year + 2 (UTC)."""
    parts = []
    for name in LOADED_SOURCES:
        df = read_source(spark, root, name)
        due = F.make_timestamp(F.col("ano") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
        parts.append(
            df.groupBy("ano").agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("atualizado_em") >= due).alias("late_rows"),
                F.max("atualizado_em").alias("max_atualizado_em"),
            ).select(F.lit(name).alias("source"), "ano", "total_rows", "late_rows", "max_atualizado_em")
        )
    return _union(parts)


def source_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct municipalities per dated source and year."""
    return _union(
        [
            read_source(spark, root, name)
            .groupBy("ano")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id_municipio").alias("municipalities"))
            .select(F.lit(name).alias("source"), "ano", "rows", "municipalities")
            for name in S.DATED_SOURCES
        ]
    )


def approx_distinct_municipalities(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct municipalities per dated source and year (relative SD ``rsd``)."""
    return _union(
        [
            read_source(spark, root, name)
            .groupBy("ano")
            .agg(
                F.approx_count_distinct("id_municipio", rsd).alias("approx_municipalities"),
                F.count(F.lit(1)).alias("rows"),
            )
            .select(F.lit(name).alias("source"), "ano", "approx_municipalities", "rows")
            for name in S.DATED_SOURCES
        ]
    )


# ---------------------------------------------------------------- validation outcomes


def _valor_reason(v: Column) -> Column:
    rounded = F.when(F.round(v) < 2.0**63, F.round(v).try_cast("long"))
    return (
        F.when(rounded.isNull(), F.lit("out_of_range"))
        .when(v < 0, F.lit("negative"))
        .when(v < 0.5, F.lit("rounds_to_zero"))
    )


def _positive_reason(v: Column) -> Column:
    return F.when(v == 0, F.lit("zero")).when(v < 0, F.lit("negative"))


def _non_negative_reason(v: Column) -> Column:
    return F.when(v < 0, F.lit("negative"))


def _score_reason(v: Column) -> Column:
    return F.when(v < S.SCORE_MIN, F.lit("negative")).when(v > S.SCORE_MAX, F.lit("above_max"))


def measure_checks(src, years=S.STUDY_YEARS) -> DataFrame:
    """One row per slice row and measure: source, id, year, measure, raw value, and the broken rule.

    ``reason`` is NULL for valid values; ``missing`` is true for NULL or NaN.
    """
    specs = [
        (S.POPULATION, E.population_rows, "populacao", _positive_reason),
        (S.GDP, E.gdp_rows, "pib", _positive_reason),
        (S.SPENDING, E.spending_rows, "valor", _valor_reason),
        (S.ENROLMENT, E.enrolment_rows, "quantidade_matricula", _non_negative_reason),
        (S.SCORES, E.score_rows, "ideb", _score_reason),
        (S.DROPOUT, E.dropout_rows, "taxa_abandono_ef_anos_iniciais", _non_negative_reason),
        (S.DROPOUT, E.dropout_rows, "taxa_abandono_ef_anos_finais", _non_negative_reason),
    ]
    parts = []
    for table, rows_of, measure, reason in specs:
        rows = rows_of(src, years)
        v = F.col(measure).cast("double")
        missing = is_missing(v, True)
        parts.append(
            rows.select(
                F.lit(table).alias("source"),
                "id_municipio",
                "ano",
                F.lit(measure).alias("measure"),
                v.alias("raw_value"),
                missing.alias("missing"),
                F.when(~missing, reason(v)).alias("reason"),
            )
        )
    return _union(parts)


def validation_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measure and study year: slice rows, values already missing, values nulled, valid values."""
    checks = measure_checks(_src(spark, root))
    return checks.groupBy("measure", "ano").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing").alias("raw_missing"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.count_if(~F.col("missing") & F.col("reason").isNull()).alias("valid"),
    )


QUARANTINE_COLUMNS = ["source", "id_municipio", "ano", "measure", "raw_value", "reason"]


def invalid_values(src, years=S.STUDY_YEARS) -> DataFrame:
    return measure_checks(src, years).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def invalid_value_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every present-but-invalid source value, with its rule, to a side table and read it back."""
    path = path or f"{run_folder(spark, 'quarantine')}/invalid_values.parquet"
    write_table(invalid_values(_src(spark, root)), path)
    return read_written(spark, path)


# ---------------------------------------------------------------- keys


def _keyed_inputs(src) -> list[tuple[str, DataFrame, bool]]:
    """(name, clean input, keyed by year) for the spine and every joined source."""
    return [
        ("clean_population_spine", E.clean_population(src), True),
        ("clean_gdp", E.clean_gdp(src), True),
        ("clean_spending", E.clean_spending(src), True),
        ("clean_enrolment_sum", E.clean_enrolment(src), True),
        ("clean_scores_pivot", E.clean_scores(src), True),
        ("clean_dropout", E.clean_dropout(src), True),
        ("municipality_name_dimension", E.name_dimension(src), False),
    ]


def join_key_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys that occur more than once in the spine or in a joined source (they multiply panel rows)."""
    parts = []
    for name, df, dated in _keyed_inputs(_src(spark, root)):
        year = F.col("ano") if dated else F.lit(None).cast("bigint")
        parts.append(
            df.filter(F.col("id_municipio").isNotNull())
            .select("id_municipio", year.alias("ano"))
            .groupBy("id_municipio", "ano")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(name).alias("source"), "id_municipio", "ano", "n_rows")
        )
    return _union(parts)


def spine_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Municipality-years a source holds but the spine lacks, so they never reach the panel."""
    inputs = _keyed_inputs(_src(spark, root))
    spine_keys = inputs[0][1].select("id_municipio", "ano").filter(F.col("id_municipio").isNotNull()).distinct()
    parts = []
    for name, df, dated in inputs[1:]:
        if not dated:
            continue
        counts = (
            df.filter(F.col("id_municipio").isNotNull())
            .groupBy("id_municipio", "ano")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parts.append(
            counts.join(spine_keys, ["id_municipio", "ano"], "left_anti").select(
                F.lit(name).alias("source"), "id_municipio", "ano", "n_rows"
            )
        )
    return _union(parts)


def panel_row_multiplication_check(spark: SparkSession, root: str) -> DataFrame:
    """Spine keys whose panel rows outnumber their spine rows, i.e. rows a join multiplied."""
    src = _src(spark, root)

    def counts(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(F.col("id_municipio").isNotNull())
            .groupBy("id_municipio", "ano")
            .agg(F.count(F.lit(1)).alias(alias))
        )

    spine = counts(E.clean_population(src), "spine_rows")
    panel = counts(E.silver_panel(src), "panel_rows")
    return spine.join(panel, ["id_municipio", "ano"], "inner").filter(
        F.col("panel_rows") > F.col("spine_rows")
    ).select("id_municipio", "ano", "spine_rows", "panel_rows")


def population_revision_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Municipality-years with two or more distinct population values, and the latest one."""
    pop = read_source(spark, root, S.POPULATION).filter(F.col("id_municipio").isNotNull())
    latest = F.max(F.struct("atualizado_em", "populacao")).alias("_latest")
    return (
        pop.groupBy("id_municipio", "ano")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("populacao").alias("n_values"),
            F.min("populacao").alias("min_populacao"),
            F.max("populacao").alias("max_populacao"),
            latest,
        )
        .filter(F.col("n_values") >= 2)
        .select(
            "id_municipio",
            "ano",
            "n_rows",
            "n_values",
            "min_populacao",
            "max_populacao",
            F.col("_latest.populacao").alias("latest_populacao"),
        )
    )


# ---------------------------------------------------------------- labels and schemas

# Expected slice labels: (table, column, label).
SLICE_LABELS = (
    (S.SPENDING, "estagio", S.PAID_STAGE),
    (S.SPENDING, "conta", S.EDUCATION_ACCOUNT),
    (S.ENROLMENT, "rede", S.ENROLMENT_NETWORK),
    (S.SCORES, "ensino", S.SCORE_LEVEL),
    (S.SCORES, "rede", S.SCORE_NETWORK),
    (S.SCORES, "anos_escolares", S.EARLY_GRADES),
    (S.SCORES, "anos_escolares", S.LATE_GRADES),
    (S.DROPOUT, "rede", S.DROPOUT_NETWORK),
    (S.DROPOUT, "localizacao", S.ALL_LOCATIONS),
)


def label_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labels that differ from a slice label only by case, accents, Unicode form or blanks.

    Each table is read once and reduced to its distinct combinations of labels with
    their row counts (a map-side combined aggregation).  Only the distinct labels in
    these are folded, not the labels of every row.
    """
    parts = []
    for table in dict.fromkeys(table for table, _, _ in SLICE_LABELS):
        columns = list(dict.fromkeys(column for name, column, _ in SLICE_LABELS if name == table))
        rows = read_source(spark, root, table).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(rows.unpivot("n_rows", columns, "column_name", "found").withColumn("table_name", F.lit(table)))
    labels = _union(parts).groupBy("table_name", "column_name", "found").agg(F.sum("n_rows").alias("n_rows"))
    expected = spark.createDataFrame(SLICE_LABELS, "table_name string, column_name string, expected string")
    near = (F.col("found") != F.col("expected")) & (fold_text("found") == fold_text("expected"))
    return (
        labels.join(F.broadcast(expected), ["table_name", "column_name"])
        .filter(near)
        .select("table_name", "column_name", "expected", "found", "n_rows")
    )


# Columns and types the panel jobs read, per source.
EXPECTED_COLUMNS = (
    (S.POPULATION, (("id_municipio", "string"), ("sigla_uf", "string"), ("ano", "bigint"), ("populacao", "bigint"))),
    (S.DIRECTORY, (("id_municipio", "string"), ("nome", "string"))),
    (S.GDP, (("id_municipio", "string"), ("ano", "bigint"), ("pib", "bigint"))),
    (
        S.SPENDING,
        (
            ("id_municipio", "string"),
            ("sigla_uf", "string"),
            ("ano", "bigint"),
            ("estagio", "string"),
            ("conta", "string"),
            ("valor", "double"),
        ),
    ),
    (
        S.ENROLMENT,
        (
            ("id_municipio", "string"),
            ("sigla_uf", "string"),
            ("ano", "bigint"),
            ("rede", "string"),
            ("etapa_ensino", "string"),
            ("quantidade_matricula", "bigint"),
        ),
    ),
    (
        S.SCORES,
        (
            ("id_municipio", "string"),
            ("sigla_uf", "string"),
            ("ano", "bigint"),
            ("rede", "string"),
            ("ensino", "string"),
            ("anos_escolares", "string"),
            ("ideb", "double"),
        ),
    ),
    (
        S.DROPOUT,
        (
            ("id_municipio", "string"),
            ("ano", "bigint"),
            ("rede", "string"),
            ("localizacao", "string"),
            ("taxa_abandono_ef_anos_iniciais", "double"),
            ("taxa_abandono_ef_anos_finais", "double"),
        ),
    ),
)

SCHEMA_CHECK = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source lacks a column the panel jobs read, or has it with another type."""


def source_schema_check(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Compare each source's declared schema with the columns the jobs read.

    Reads only table metadata.  With ``strict`` it raises before any job runs
    when a column is missing or has another type.
    """
    rows = []
    for table, columns in EXPECTED_COLUMNS:
        found = {f.name: f.dataType.simpleString() for f in read_source(spark, root, table).schema.fields}
        for column, expected in columns:
            got = found.get(column)
            status = "missing" if got is None else ("ok" if got == expected else "type_mismatch")
            rows.append((table, column, expected, got, status))
    bad = [r for r in rows if r[4] != "ok"]
    if strict and bad:
        raise SchemaMismatch(f"sources do not offer the expected columns: {bad}")
    return spark.createDataFrame(rows, SCHEMA_CHECK)
