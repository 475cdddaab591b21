"""Settled revisions and value histories, against reference SQL and small made-up rows."""

import datetime as dt
import os

import pytest

from panelkit.plans import study as S
from panelkit.plans import versions as V
from panelkit.plans import versions_sql as R
from tests.helpers import assert_same_rows

QUERIES = [(V.resolved_panel, R.RESOLVED_PANEL_SQL), (V.value_version_history, R.VALUE_VERSION_HISTORY_SQL)]


@pytest.mark.parametrize("query, sql", QUERIES)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_matches_reference_sql(spark, data_dir, query, sql, folder):
    root = os.path.join(data_dir, folder)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_repeating_every_row_changes_nothing(spark, data_dir):
    src = S.Sources(spark, os.path.join(data_dir, "odd"))
    twice = src.replace(**{name: src[name].union(src[name]) for name in S.DATED_SOURCES})
    for build in (V.resolved_rows, V.value_spans):
        once, again = build(src), build(twice)
        assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_spans_of_one_figure(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    values = [(3, 5), (1, 7), (2, 7), (2, 4), (4, None), (5, None), (5, None), (6, 5)]  # (day, value)
    population = spark.createDataFrame([("1", "AA", 2017, v, day(n)) for n, v in values] + [(None, "AA", 2017, 1, day(1))],
                                       "id_municipio string, sigla_uf string, ano long, populacao long, atualizado_em timestamp")
    gdp = spark.createDataFrame([], "id_municipio string, ano long, pib long, atualizado_em timestamp")
    spending = spark.createDataFrame([("1", 2017, "Despesas Pagas", "Educação", float("nan"), day(1))],
                                     "id_municipio string, ano long, estagio string, conta string, valor double, atualizado_em timestamp")
    found = V.value_spans({S.POPULATION: population, S.GDP: gdp, S.SPENDING: spending}).orderBy("measure", "version").collect()
    assert [tuple(r)[3:] for r in found] == [
        (1, 7.0, day(1), day(3)), (2, 5.0, day(3), day(4)), (3, None, day(4), day(6)), (4, 5.0, day(6), None), (1, None, day(1), None),
    ]
