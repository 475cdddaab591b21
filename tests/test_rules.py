"""Validation rules at their boundaries, and a hand-made panel with one municipality per rule.

Every source row here is made up for the test.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.functions import (
    guarded_ratio,
    non_negative_or_null,
    positive_or_null,
    safe_double,
    safe_long,
    within_or_null,
)
from panelkit.plans import education as E
from panelkit.plans import layers as L
from panelkit.plans import study as S


def _values(spark, values, ddl, rule):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(rule(F.col("v"), df.schema["v"].dataType)).collect()]


def test_safe_long_on_doubles(spark):
    got = _values(spark, [2.5, 0.5, -0.4, float("nan"), float("inf"), 1e19, None], "double", safe_long)
    assert got == [3, 1, 0, None, None, None, None]


def test_safe_long_on_text(spark):
    got = _values(spark, ["12", " 12 ", "12.7", "1e3", "0x1A", "abc", ""], "string", safe_long)
    assert got == [12, 12, None, None, None, None, None]


def test_texts_count_as_numbers_only_as_a_whole(spark):
    texts = ["5.5", " 7 ", "-.5", "1e3", "2.", "5.5*", "1.5d", "1.5F", "0x1p3", "NaN", "Infinity", "1 2", "", "5,5", None]
    assert _values(spark, texts, "string", safe_double) == [5.5, 7.0, -0.5, 1000.0, 2.0] + [None] * 10


def test_safe_double_on_text(spark):
    assert _values(spark, ["5.5", "5,5", "abc", "NaN"], "string", lambda c, _: safe_double(c)) == [5.5, None, None, None]


def test_bounds(spark):
    assert _values(spark, [1, 0, -1, None], "bigint", lambda c, _: positive_or_null(c)) == [1, None, None, None]
    assert _values(spark, [0, -1], "bigint", lambda c, _: non_negative_or_null(c)) == [0, None]
    assert _values(spark, [0.0, 10.0, -0.1, 10.1], "double", lambda c, _: within_or_null(c, 0.0, 10.0)) == [
        0.0, 10.0, None, None]
    rates = _values(spark, [0.0, 150.0, -0.1, float("nan")], "double", lambda c, _: non_negative_or_null(c, True))
    assert rates == [0.0, 150.0, None, None]


def test_guarded_ratio_rounds_the_scaled_quotient(spark):
    pairs = [(10, 3), (1, 8), (201, 200), (1, 0), (1, -2), (1, None), (None, 2)]
    df = spark.createDataFrame(pairs, "num bigint, den bigint")
    got = [r[0] for r in df.select(guarded_ratio("num", "den")).collect()]
    assert got == [3.33, 0.13, 1.0, None, None, None, None]


# ---------------------------------------------------------------- hand-made panel

YEARS = (2017, 2019)
DEFAULT = {
    "populacao": 1000,
    "pib": 5_000_000,
    "valor": 300_000.0,
    "matriculas": [100, 50],
    "ideb": (5.5, 4.5),
    "abandono": (1.0, 3.0),
}
# Per municipality: the 2019 values that differ from DEFAULT (None means "no row").
CHANGES = {
    "01": {},
    "02": {"populacao": 0},
    "03": {"pib": -1},
    "04": {"valor": None},
    "05": {"matriculas": [100, -30, None]},
    "06": {"matriculas": [0, 0]},
    "07": {"matriculas": [-5, None]},
    "08": {"ideb": (0.0, 10.0), "abandono": (0.0, 150.0)},
    "09": {"ideb": (10.1, 4.5)},
    "10": {"ideb": ([4.0, 6.0, 11.0], 4.5)},
    "11": {"abandono": (-0.1, 3.0)},
    "12": {"populacao": None},
    "13": {},
    "14": {"pib": [5_000_000, 5_000_000]},
    "15": {"valor": 300_000.5},
    "16": {"valor": 0.4},
    "17": {"pib": 201, "populacao": 200},
    "18": {"abandono": (float("nan"), 3.0)},
    "19": {},
    "20": {"pib": 0},
    "21": {},
}


def _as_list(v):
    return v if isinstance(v, list) else [v]


def _hand_made_sources(spark):
    pop, gdp, spend, enrol, scores, drop = [], [], [], [], [], []
    for mid, change in CHANGES.items():
        for year in YEARS:
            v = {**DEFAULT, **(change if year == 2019 else {})}
            no_spine = mid == "19" or (mid == "20" and year == 2017)
            if v["populacao"] is not None and not no_spine:
                pop.append((mid, "BA", year, v["populacao"]))
            gdp += [(mid, year, g) for g in _as_list(v["pib"])]
            if v["valor"] is not None:
                spend.append((mid, "BA", year, "Despesas Pagas", "Educação", v["valor"]))
            enrol += [(mid, "BA", year, "Municipal", "Ensino Fundamental - Anos Iniciais", q) for q in v["matriculas"]]
            early, late = v["ideb"]
            scores += [(mid, "BA", year, "municipal", "fundamental", "iniciais (1-5)", s) for s in _as_list(early)]
            scores.append((mid, "BA", year, "municipal", "fundamental", "finais (6-9)", late))
            drop.append((mid, year, "municipal", "total", *v["abandono"]))
    # Rows that each fail one slice label or the year filter (municipality 01).
    pop.append(("01", "BA", 2018, 7))
    spend += [("01", "BA", 2019, "Despesas Empenhadas", "Educação", 9.0), ("01", "BA", 2019, "Despesas Pagas", "Educacao", 9.0)]
    enrol += [("01", "BA", 2019, "municipal", "Ensino Fundamental - Anos Iniciais", 9),
              ("01", "BA", 2019, "Municipal", "Ensino Médio", 9)]
    scores += [("01", "BA", 2019, "municipal", "medio", "iniciais (1-5)", 9.9),
               ("01", "BA", 2019, "Municipal", "fundamental", "iniciais (1-5)", 9.9)]
    drop.append(("01", 2019, "municipal", "rural", 9.0, 9.0))
    enrol.append(("21", "SE", 2019, "Municipal", "Ensino Fundamental - Anos Iniciais", 10))
    pop.append((None, "BA", 2019, 1000))
    directory = [(mid, f"Municipio {mid}") for mid in CHANGES if mid != "13"]
    tables = {
        S.POPULATION: spark.createDataFrame(pop, "id_municipio string, sigla_uf string, ano bigint, populacao bigint"),
        S.DIRECTORY: spark.createDataFrame(directory, "id_municipio string, nome string"),
        S.GDP: spark.createDataFrame(gdp, "id_municipio string, ano bigint, pib bigint"),
        S.SPENDING: spark.createDataFrame(
            spend, "id_municipio string, sigla_uf string, ano bigint, estagio string, conta string, valor double"),
        S.ENROLMENT: spark.createDataFrame(
            enrol, "id_municipio string, sigla_uf string, ano bigint, rede string, etapa_ensino string, "
                   "quantidade_matricula bigint"),
        S.SCORES: spark.createDataFrame(
            scores, "id_municipio string, sigla_uf string, ano bigint, rede string, ensino string, "
                    "anos_escolares string, ideb double"),
        S.DROPOUT: spark.createDataFrame(
            drop, "id_municipio string, ano bigint, rede string, localizacao string, "
                  "taxa_abandono_ef_anos_iniciais double, taxa_abandono_ef_anos_finais double"),
    }
    return S.Sources(tables=tables)


@pytest.fixture(scope="module")
def hand_made(spark):
    src = _hand_made_sources(spark)
    rows = L.label_panel(E.silver_panel(src)).collect()
    return src, rows


def _rows_of(rows, mid, year=2019):
    return [r for r in rows if r.id_municipio == mid and r.ano == year]


def test_hand_made_class_sizes(hand_made):
    _, rows = hand_made
    assert len(rows) == 41
    classes = Counter(r["class"] for r in rows)
    assert classes == {"complete": 20, "incomplete": 20, "unbalanced": 1}
    ids = {c: {r.id_municipio for r in rows if r["class"] == c and r.id_municipio is not None} for c in classes}
    assert len(ids["complete"]) == 9 and len(ids["incomplete"]) == 10 and ids["unbalanced"] == {"12"}
    assert {r.id_municipio for r in rows} == (set(CHANGES) - {"19"}) | {None}


def test_hand_made_values(hand_made):
    _, rows = hand_made
    (r01,) = _rows_of(rows, "01")
    assert (r01.populacao, r01.gastos_educacao, r01.quantidade_matricula, r01.ideb_iniciais) == (1000, 300_000, 150, 5.5)
    assert (r01.pib_per_capita, r01.gasto_por_aluno, r01["class"]) == (5000.0, 2000.0, "complete")
    assert _rows_of(rows, "01", 2018) == []
    (r02,) = _rows_of(rows, "02")
    assert r02.populacao is None and r02.pib_per_capita is None and r02["class"] == "incomplete"
    (r05,) = _rows_of(rows, "05")
    assert (r05.quantidade_matricula, r05.gasto_por_aluno, r05["class"]) == (100, 3000.0, "complete")
    (r06,) = _rows_of(rows, "06")
    assert (r06.quantidade_matricula, r06.gasto_por_aluno) == (0, None)
    (r07,) = _rows_of(rows, "07")
    assert r07.quantidade_matricula is None
    (r08,) = _rows_of(rows, "08")
    assert (r08.ideb_iniciais, r08.ideb_finais, r08.taxa_abandono_ef_anos_iniciais, r08.taxa_abandono_ef_anos_finais) == (
        0.0, 10.0, 0.0, 150.0)
    assert _rows_of(rows, "09")[0].ideb_iniciais is None
    assert _rows_of(rows, "10")[0].ideb_iniciais == 6.0
    (r11,) = _rows_of(rows, "11")
    assert (r11.taxa_abandono_ef_anos_iniciais, r11.taxa_abandono_ef_anos_finais) == (None, 3.0)
    assert [r.ano for r in rows if r.id_municipio == "12"] == [2017]
    assert all(r.nome is None and r["class"] == "complete" for r in rows if r.id_municipio == "13")
    assert len(_rows_of(rows, "14")) == 2 and all(r["class"] == "complete" for r in _rows_of(rows, "14"))
    (r15,) = _rows_of(rows, "15")
    assert (r15.gastos_educacao, r15.gasto_por_aluno) == (300_001, 2000.01)
    assert _rows_of(rows, "16")[0].gastos_educacao is None
    assert _rows_of(rows, "17")[0].pib_per_capita == 1.0
    assert _rows_of(rows, "18")[0].taxa_abandono_ef_anos_iniciais is None
    (r20,) = [r for r in rows if r.id_municipio == "20"]
    assert (r20.ano, r20.pib, r20.pib_per_capita, r20["class"]) == (2019, None, None, "incomplete")
    r21 = _rows_of(rows, "21")
    assert sorted(r.gasto_por_aluno for r in r21) == [2000.0, 30000.0] and {r.sigla_uf for r in r21} == {"BA"}
    (unkeyed,) = [r for r in rows if r.id_municipio is None]
    assert unkeyed.pib is None and unkeyed.nome is None and unkeyed["class"] == "incomplete"


def test_hand_made_bronze_enrolment_is_unvalidated(hand_made):
    src, _ = hand_made
    bronze = {(r.id_municipio, r.sigla_uf, r.ano): r.quantidade_matricula for r in E.bronze_enrolment(src).collect()}
    assert bronze[("05", "BA", 2019)] == 70
    assert bronze[("07", "BA", 2019)] == -5
    assert bronze[("21", "SE", 2019)] == 10


# ---------------------------------------------------------------- nested responses

# A made-up response: two variables, the first with two results; ids 98 and 99 lie outside the
# first result of the first variable.
RESPONSE_BODY = """[
  {"resultados": [
    {"series": [
      {"localidade": {"id": "01", "nome": "São Exemplo"}, "extra": 1},
      {"localidade": {"id": "02", "nome": "Vila d'Água"}},
      {"localidade": {"id": "02", "nome": "Vila d'Água"}}
    ]},
    {"series": [{"localidade": {"id": "98", "nome": "Second result"}}]}
  ]},
  {"resultados": [{"series": [{"localidade": {"id": "99", "nome": "Second variable"}}]}]}
]"""


def test_flatten_names_reads_first_result_of_first_variable(spark):
    from panelkit.plans.names import flatten_names

    docs = spark.createDataFrame([(RESPONSE_BODY,), ("[]",), ("not json",), (None,)], "corpo string")
    got = Counter(tuple(r) for r in flatten_names(docs).collect())
    assert got == Counter({("01", "São Exemplo"): 1, ("02", "Vila d'Água"): 2})
