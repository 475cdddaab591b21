"""Completing the panel: gaps filled from a municipality's own neighbouring years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import guarded_ratio, round_half_away
from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.sources.storage import stored

#: Measures that can be filled, and whether they are whole numbers.
MEASURES = {
    "populacao": True,
    "pib": True,
    "gastos_educacao": True,
    "quantidade_matricula": True,
    "ideb_iniciais": False,
    "ideb_finais": False,
    "taxa_abandono_ef_anos_iniciais": False,
    "taxa_abandono_ef_anos_finais": False,
}


def own_history(panel: DataFrame) -> DataFrame:
    """Per municipality, a ``history`` of one struct for each year with the largest value of every measure.

    Values are combined before the shuffle, so a municipality takes no more than
    one small struct for each year, however many rows it has.
    """
    keyed = panel.where(F.col(S.ENTITY).isNotNull())
    yearly = keyed.groupBy(S.ENTITY, S.PERIOD).agg(*[F.max(c).alias(c) for c in MEASURES])
    return yearly.groupBy(S.ENTITY).agg(F.collect_list(F.struct(S.PERIOD, *MEASURES)).alias("history"))


def on_the_line(measure: str) -> Column:
    """Straight-line value between the nearest earlier and the nearest later year that has one."""
    year = F.col(S.PERIOD)
    points = F.transform(
        F.filter("history", lambda h: h[measure].isNotNull()),
        lambda h: F.struct(h[S.PERIOD].alias("year"), h[measure].cast("double").alias("value")),
    )
    before = F.array_max(F.filter(points, lambda p: p["year"] < year))
    after = F.array_min(F.filter(points, lambda p: p["year"] > year))
    slope = (after["value"] - before["value"]) / (after["year"] - before["year"])
    return before["value"] + slope * (year - before["year"])


def fill_gaps(panel: DataFrame, years=S.STUDY_YEARS) -> DataFrame:
    """The panel's rows of ``years`` with missing measures interpolated, both ratios, and the number of values ``filled``.

    ``panel`` holds all years that may lend values.  Present values never change, only
    observed values serve to fill, and without a value on both sides a gap stays.
    Rows without a municipality id get nothing filled.
    """
    rows = panel.where(F.col(S.PERIOD).isin(list(years))).join(own_history(panel), S.ENTITY, "left")
    values = {}
    for measure, whole in MEASURES.items():
        line = on_the_line(measure)
        values[measure] = F.coalesce(F.col(measure), round_half_away(line).cast("long") if whole else line)
    filled = rows.select("*", *[v.alias(f"_{c}") for c, v in values.items()])
    count = reduce(lambda a, b: a + b, [(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("long") for c in MEASURES])
    columns = [F.col(f"_{c}").alias(c) if c in MEASURES else F.col(c) for c in S.PANEL_COLUMNS[:-2]]
    return filled.select(*columns, count.alias("filled")).select(
        *S.PANEL_COLUMNS[:-2],
        guarded_ratio("pib", "populacao").alias("pib_per_capita"),
        guarded_ratio("gastos_educacao", "quantidade_matricula").alias("gasto_por_aluno"),
        "filled",
    )


def panel_gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """The study-year panel with gaps filled from each municipality's other years."""
    return fill_gaps(stored(E.silver_panel(S.Sources(spark, root), years=None), "all-years"))
