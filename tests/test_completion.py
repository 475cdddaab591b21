"""Filling gaps, linking names, targets and text deliveries, with results worked out by hand or by reference SQL."""

import os

import pytest

from panelkit.plans import analysis, completion, names
from panelkit.plans import education as E
from panelkit.plans import education_sql as Q
from panelkit.plans import report_sql as R
from panelkit.plans import study as S
from tests.helpers import assert_same_rows, normalise


@pytest.mark.parametrize("query, sql", [(completion.panel_gap_interpolation, Q.PANEL_GAP_INTERPOLATION_SQL),
                                        (analysis.ideb_target_attainment, R.IDEB_TARGET_ATTAINMENT_SQL)])
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    odd = os.path.join(data_dir, "odd")
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def panel_row(name, year, **values):
    return tuple({"id_municipio": name, "sigla_uf": "AA", "ano": year, **values}.get(c) for c in S.PANEL_COLUMNS)


def test_gaps_are_filled_from_both_sides_only(spark):
    rows = [
        panel_row("1", 2015, ideb_iniciais=5.0, populacao=100),
        panel_row("1", 2015, ideb_iniciais=4.0),  # of several values the largest counts
        panel_row("1", 2017, pib=900),
        panel_row("1", 2019, ideb_iniciais=5.4, populacao=105),
        panel_row("1", 2021, pib=50, gastos_educacao=7),  # nothing earlier for spending
        panel_row("2", 2017, ideb_iniciais=1.0),
        panel_row(None, 2017), panel_row(None, 2015, populacao=1), panel_row(None, 2019, populacao=3),
    ]
    found = completion.fill_gaps(spark.createDataFrame(rows, S.PANEL_DDL)).collect()
    by_key = {(r.id_municipio, r.ano): r for r in found}
    assert len(found) == 5
    first, second = by_key["1", 2017], by_key["1", 2019]
    assert first.ideb_iniciais == pytest.approx(5.2) and first.populacao == 103  # 102.5, away from zero
    assert (first.pib_per_capita, first.filled) == (8.74, 2)
    assert (second.pib, second.populacao, second.filled) == (475, 105, 1)
    assert by_key["2", 2017].filled == by_key[None, 2017].filled == 0


def test_names_link_by_name_and_state(spark):
    """All names are made up."""
    directory = [("1", "AA", "São João"), ("2", "BB", "SAO  JOAO "), ("3", "AA", "Vila d'Oeste"), ("4", "AA", None),
                 ("5", "CC", "Nova"), ("6", "CC", "nova "), ("7", "AA", "São-Rio")]
    texts = ["sao joao - AA", "São João - BB", "Vila dOeste - AA", "Nova - CC", "Nova - DD", "No state", "A - b - AA",
             "São-Rio - AA", "São João - AA ", "São João - aa", None, "Nova - CC", " - AA"]
    found = names.link_names(
        spark.createDataFrame([(t,) for t in texts], "nome string"),
        spark.createDataFrame(directory, "id_municipio string, sigla_uf string, nome string"),
    )
    assert {r.nome: tuple(r)[1:] for r in found.collect()} == {
        "sao joao - AA": ("AA", 1, "1"), "São João - BB": ("BB", 1, "2"), "Vila dOeste - AA": ("AA", 0, None),
        "Nova - CC": ("CC", 2, None), "Nova - DD": ("DD", 0, None), "No state": (None, 0, None), "A - b - AA": ("AA", 0, None),
        "São-Rio - AA": ("AA", 1, "7"), "São João - AA ": (None, 0, None), "São João - aa": (None, 0, None), " - AA": ("AA", 0, None),
    }
    assert found.count() == 11


def test_panel_from_texts_equals_the_panel_from_numbers(spark, data_dir):
    src = S.Sources(spark, os.path.join(data_dir, "odd"))
    measures = {S.POPULATION: ["populacao"], S.GDP: ["pib"], S.ENROLMENT: ["quantidade_matricula"], S.SCORES: ["ideb"],
                S.DROPOUT: ["taxa_abandono_ef_anos_iniciais", "taxa_abandono_ef_anos_finais"]}
    texts = {t: src[t].withColumns({c: src[t][c].cast("string") for c in cs}) for t, cs in measures.items()}
    assert texts[S.SCORES].schema["ideb"].dataType.simpleString() == "string"
    panel = E.silver_panel(src.replace(**texts))
    assert panel.schema == E.silver_panel(src).schema
    assert normalise(map(tuple, panel.collect())) == normalise(map(tuple, E.silver_panel(src).collect()))
