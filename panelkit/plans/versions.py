"""Repeated and revised source rows: a panel that settles them, and the history of values they leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import guarded_ratio
from panelkit.operators.history import exact_distinct
from panelkit.operators.panel import attach
from panelkit.plans import education as E
from panelkit.plans import study as S

KEYS = ["id_municipio", "ano"]
LOADED = "atualizado_em"


def _latest(value: Column) -> Column:
    """The non-NULL value with the latest load time, and of those the largest."""
    return F.max(F.when(value.isNotNull(), F.struct(LOADED, value.alias("value"))))["value"]


def resolved_rows(src, years: E.Years = S.STUDY_YEARS) -> DataFrame:
    """The silver panel with exactly one row for each municipality and year of the population table.

    Of population, GDP and spending the latest valid value counts, so an invalid revision
    doesn't hide an earlier valid one.  Enrolment is the sum over different rows; scores and
    dropout rates, which carry no load time, are the largest valid ones.  Rows without an id are left out.
    """
    population, gdp = E.population_rows(src, years), E.gdp_rows(src, years)
    spending, enrolment = E.spending_rows(src, years), exact_distinct(E.enrolment_rows(src, years))
    rates = ["taxa_abandono_ef_anos_iniciais", "taxa_abandono_ef_anos_finais"]
    spine = population.where(F.col("id_municipio").isNotNull()).groupBy(*KEYS).agg(
        _latest(F.col("sigla_uf")).alias("sigla_uf"), _latest(E.valid_population(population)).alias("populacao")
    )
    facts = [
        gdp.groupBy(*KEYS).agg(_latest(E.valid_gdp(gdp)).alias("pib")),
        spending.groupBy(*KEYS).agg(_latest(E.valid_spending(spending)).alias("gastos_educacao")),
        enrolment.groupBy(*KEYS).agg(F.sum(E.valid_enrolment(enrolment)).alias("quantidade_matricula")),
        E.clean_scores(src, years).groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in ("ideb_iniciais", "ideb_finais")]),
        E.clean_dropout(src, years).groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in rates]),
    ]
    panel = attach(spine, facts, KEYS, dimensions=[(E.name_dimension(src), ["id_municipio"])])
    return panel.select(
        *S.PANEL_COLUMNS[:-2],
        guarded_ratio("pib", "populacao").alias("pib_per_capita"),
        guarded_ratio("gastos_educacao", "quantidade_matricula").alias("gasto_por_aluno"),
    )


def resolved_panel(spark: SparkSession, root: str) -> DataFrame:
    """The study-year panel with one row for each municipality and year."""
    return resolved_rows(S.Sources(spark, root))


def value_spans(src) -> DataFrame:
    """When each population, GDP and education spending figure was the current one.

    One row for each span in which a municipality's value for a year stays the same, with
    its ``version`` from 1; ``valid_to`` is NULL for the current one.  Of rows loaded at
    the same time the largest value counts, and NaN counts as NULL.  Values are as delivered.
    """
    measures = {"populacao": src[S.POPULATION], "pib": src[S.GDP], "valor": E.spending_rows(src, None)}
    loads = None
    for measure, rows in measures.items():
        value = F.nanvl(F.col(measure).cast("double"), F.lit(None).cast("double"))
        some = rows.where(F.col("id_municipio").isNotNull()).groupBy(F.lit(measure).alias("measure"), *KEYS, LOADED).agg(
            F.max(value).alias("value")
        )
        loads = some if loads is None else loads.unionByName(some)
    # A key has one row for each of its load times, so its window stays small.
    key = ["measure", *KEYS]
    in_order = Window.partitionBy(*key).orderBy(LOADED)
    before = F.lag(F.struct("value")).over(in_order)
    starts = loads.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")))
    return starts.select(
        *key, F.row_number().over(in_order).cast("bigint").alias("version"), "value",
        F.col(LOADED).alias("valid_from"), F.lead(LOADED).over(in_order).alias("valid_to"),
    ).select("measure", *KEYS, "version", "value", "valid_from", "valid_to")


def value_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Spans of validity of every population, GDP and education spending figure, over all years."""
    return value_spans(S.Sources(spark, root))
