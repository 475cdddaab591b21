"""Reports and analyses: reference SQL on the dirty tables, brute force where SQL cannot state the result."""

import json
import math
import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import analysis, names, quality
from panelkit.plans import report_sql as R
from tests.helpers import assert_same_rows, duckdb_rows, normalise

ORACLE_CASES = [
    (quality.late_row_report, R.LATE_ROW_REPORT_SQL),
    (quality.source_year_coverage, R.SOURCE_YEAR_COVERAGE_SQL),
    (quality.validation_null_report, R.VALIDATION_NULL_REPORT_SQL),
    (quality.invalid_value_quarantine, R.INVALID_VALUE_QUARANTINE_SQL),
    (quality.join_key_duplicate_report, R.JOIN_KEY_DUPLICATE_REPORT_SQL),
    (quality.spine_orphan_report, R.SPINE_ORPHAN_REPORT_SQL),
    (quality.panel_row_multiplication_check, R.PANEL_ROW_MULTIPLICATION_SQL),
    (quality.population_revision_conflicts, R.POPULATION_REVISION_CONFLICTS_SQL),
    (quality.label_variant_audit, R.LABEL_VARIANT_AUDIT_SQL),
    (analysis.state_year_summary, R.STATE_YEAR_SUMMARY_SQL),
    (analysis.enrolment_weighted_state_ideb, R.ENROLMENT_WEIGHTED_STATE_IDEB_SQL),
    (analysis.municipality_change_2017_2019, R.MUNICIPALITY_CHANGE_SQL),
    (analysis.ideb_top10_by_state, R.IDEB_TOP10_BY_STATE_SQL),
    (analysis.gdp_per_capita_deciles, R.GDP_PER_CAPITA_DECILES_SQL),
    (analysis.spending_outliers_by_state, R.SPENDING_OUTLIERS_SQL),
    (analysis.enrolment_heavy_hitters, R.ENROLMENT_HEAVY_HITTERS_SQL),
    (analysis.enrolment_stage_pivot, R.ENROLMENT_STAGE_PIVOT_SQL),
    (analysis.dropout_location_gap, R.DROPOUT_LOCATION_GAP_SQL),
    (analysis.education_spending_share, R.EDUCATION_SPENDING_SHARE_SQL),
    (analysis.spending_stage_funnel, R.SPENDING_STAGE_FUNNEL_SQL),
    (analysis.ideb_trend_slope, R.IDEB_TREND_SLOPE_SQL),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_report_matches_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_labels_are_counted_in_one_scan_before_they_are_folded(spark, odd, capsys):
    quality.label_variant_audit(spark, odd).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == len({table for table, _, _ in quality.SLICE_LABELS})
    assert all("HashAggregate" in steps for steps in re.findall(r"ArrowEvalPython(.*?)FileScan", plan, re.DOTALL))


def test_variants_are_counted_over_all_rows(spark, tmp_path):
    tables = {  # made-up labels
        "despesas_funcao": ("estagio string, conta string", [
            ("Despesas Pagas", "EDUCAÇÃO"), ("despesas  pagas ", "EDUCAÇÃO"), (None, "EDUCAÇÃO"), ("", "Educação"), ("", None)]),
        "matriculas_etapa": ("rede string", [("Municipal",), (None,), ("",), ("Estadual",)]),
        "ideb_municipio": ("ensino string, rede string, anos_escolares string", []),
        "indicadores_educacionais": ("rede string, localizacao string", [("Municipal", "Total")] * 2),
    }
    for table, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(map(tuple, quality.label_variant_audit(spark, str(tmp_path)).collect())) == [
        ("despesas_funcao", "conta", "Educação", "EDUCAÇÃO", 3),
        ("despesas_funcao", "estagio", "Despesas Pagas", "despesas  pagas ", 1),
        ("indicadores_educacionais", "localizacao", "total", "Total", 2),
        ("indicadores_educacionais", "rede", "municipal", "Municipal", 2),
    ]


# ---------------------------------------------------------------- approximations


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = {(r.source, r.ano): (r.approx_municipalities, r.rows)
              for r in quality.approx_distinct_municipalities(spark, sf01).collect()}
    exact = {(r.source, r.ano): (r.municipalities, r.rows) for r in quality.source_year_coverage(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for key, (est, rows) in approx.items():
        true, true_rows = exact[key]
        assert rows == true_rows
        assert abs(est - true) <= 0.05 * true, (key, est, true)


def test_quantiles_within_rank_error(spark, odd):
    got = analysis.approx_spending_per_student_quantiles(spark, odd).collect()
    panel = analysis.E.silver_panel(analysis.S.Sources(spark, odd)).filter(
        F.col("gasto_por_aluno").isNotNull() & F.col("sigla_uf").isNotNull()
    )
    groups = {}
    for r in panel.select("sigla_uf", "ano", "gasto_por_aluno").collect():
        groups.setdefault((r.sigla_uf, r.ano), []).append(r.gasto_por_aluno)
    assert {(r.sigla_uf, r.ano) for r in got} == set(groups)
    assert len(got) == 5 * len(groups)
    for r in got:
        values = sorted(groups[(r.sigla_uf, r.ano)])
        n = len(values)
        assert r.n_rows == n
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= 0.01 * n, (r, target)


def test_heavy_hitters_report_the_large_municipality(spark, sf01):
    hitters = {r.id_municipio: r.est_rows for r in analysis.enrolment_heavy_hitters(spark, sf01).collect()}
    assert "1000000" in hitters


# ---------------------------------------------------------------- regression and sampling


def test_regression_matches_numpy(spark, sf01):
    got = {r.term: r for r in analysis.ideb_spending_regression(spark, sf01).collect()}
    cc = analysis.complete_cases(analysis.S.Sources(spark, sf01)).select(
        "ideb_iniciais", "gasto_por_aluno", "pib_per_capita"
    ).collect()
    y = np.array([r[0] for r in cc])
    X = np.column_stack([np.ones(len(cc)), [r[1] for r in cc], [r[2] for r in cc]])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    for term, b in zip(["intercept", "gasto_por_aluno", "pib_per_capita"], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term].n == len(cc)
        assert got[term].r2 == pytest.approx(r2, rel=1e-6)


def test_stratified_sample_draws_ceil_tenth_per_state(spark, sf01):
    sample = analysis.stratified_panel_sample(spark, sf01, 0.1, 7)
    cc = analysis.complete_cases(analysis.S.Sources(spark, sf01))
    state_of = {r.id_municipio: r.s for r in cc.groupBy("id_municipio").agg(F.max("sigla_uf").alias("s")).collect()
                if r.id_municipio is not None}
    k = Counter(state_of.values())
    drawn = {r.id_municipio for r in sample.select("id_municipio").distinct().collect()}
    assert Counter(state_of[i] for i in drawn) == {s: math.ceil(0.1 * n) for s, n in k.items()}
    full = normalise(cc.join(sample.select("id_municipio").distinct(), "id_municipio", "left_semi").collect())
    assert normalise(sample.collect()) == full
    again = analysis.stratified_panel_sample(spark, sf01, 0.1, 7)
    assert normalise(again.collect()) == normalise(sample.collect())


# ---------------------------------------------------------------- JSON responses against a Python reading


def _documents(root):
    return duckdb_rows("SELECT id_resposta, consulta, corpo FROM respostas_api", root)[1]


def _parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def _first_series(doc):
    try:
        series = doc[0]["resultados"][0]["series"]
    except (IndexError, KeyError, TypeError):
        return None
    return series if isinstance(series, list) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_directory_matches_python_reading(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = Counter()
    for _, _, body in _documents(root):
        doc = _parse(body)
        for item in (_first_series(doc) or []) if doc else []:
            loc = item.get("localidade") or {}
            want[(loc.get("id"), loc.get("nome"))] += 1
    got = Counter((r.id, r.nome) for r in names.name_directory_from_json(spark, root).collect())
    assert got == want


def _int_text(t):
    t = t.strip() if isinstance(t, str) else None
    if t and (t.lstrip("-").isdigit()) and t.count("-") <= 1 and (t[0] == "-" or t[0].isdigit()):
        return int(t)
    return None


def test_population_series_matches_python_reading(spark, odd):
    want = Counter()
    for _, _, body in _documents(odd):
        doc = _parse(body)
        for item in (_first_series(doc) or []) if doc else []:
            loc = item.get("localidade") or {}
            for year, value in (item.get("serie") or {}).items():
                want[(loc.get("id"), loc.get("nome"), int(year), _int_text(value))] += 1
    got = Counter(tuple(r) for r in names.api_population_series(spark, odd).collect())
    assert got == want


def test_flatten_all_matches_python_reading(spark, odd):
    want = Counter()
    for rid, _, body in _documents(odd):
        doc = _parse(body)
        for vi, var in enumerate(doc or []):
            for ri, res in enumerate(var.get("resultados") or []):
                for item in res.get("series") or []:
                    loc = item.get("localidade") or {}
                    want[(rid, vi, ri, var.get("id"), loc.get("id"), loc.get("nome"))] += 1
    got = Counter(tuple(r) for r in names.json_series_flatten_all(spark, odd).collect())
    assert got == want


def test_document_validation_matches_python_reading(spark, odd, scratch):
    want = {}
    for rid, consulta, body in _documents(odd):
        doc = _parse(body)
        if doc is None:
            want[rid] = (consulta, "malformed", 0, 0)
        elif not doc:
            want[rid] = (consulta, "empty", 0, 0)
        elif _first_series(doc) is None:
            want[rid] = (consulta, "no_series", 0, 0)
        else:
            s = _first_series(doc)
            ids = {(i.get("localidade") or {}).get("id") for i in s} - {None}
            want[rid] = (consulta, "ok", len(s), len(ids))
    got = {r.id_resposta: (r.consulta, r.status, r.n_items, r.n_ids)
           for r in names.api_document_validation(spark, odd, f"{scratch}/q").collect()}
    assert got == want
    quarantined = {r.id_resposta for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert quarantined == {k for k, v in want.items() if v[1] != "ok"}


def test_name_reconciliation_matches_python_reading(spark, odd):
    directory = {r[0]: r[1] for r in duckdb_rows("SELECT id_municipio, nome FROM diretorio_municipio", odd)[1]}
    pairs = set()
    for _, _, body in _documents(odd):
        doc = _parse(body)
        for item in (_first_series(doc) or []) if doc else []:
            loc = item.get("localidade") or {}
            nome = loc.get("nome")
            if nome is not None and len(nome) >= 5 and nome[-5:-2] == " - " and nome[-2:].isalpha():
                nome = nome[:-5]
            pairs.add((loc.get("id"), nome))

    def norm(t):
        return " ".join(unicodedata.normalize("NFC", t).split()).lower()

    want = Counter()
    for i, api in pairs:
        d = directory.get(i)
        if d is None:
            status = "missing"
        elif d == api:
            status = "equal"
        elif api is not None and norm(d) == norm(api):
            status = "equal_normalised"
        else:
            status = "different"
        want[(i, api, d, status)] += 1
    got = Counter(tuple(r) for r in names.name_reconciliation(spark, odd).collect())
    assert got == want


def test_schema_check_passes_and_fails(spark, odd, scratch):
    rows = quality.source_schema_check(spark, odd).collect()
    assert rows and all(r.status == "ok" for r in rows)
    broken = f"{scratch}/broken"
    spark.read.parquet(f"{odd}/populacao.parquet").drop("populacao").write.parquet(f"{broken}/populacao.parquet")
    for t in ("diretorio_municipio", "pib_municipio", "despesas_funcao", "matriculas_etapa", "ideb_municipio",
              "indicadores_educacionais"):
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(f"{broken}/{t}.parquet")
    with pytest.raises(quality.SchemaMismatch):
        quality.source_schema_check(spark, broken)
    report = {(r.table_name, r.column_name): r.status for r in quality.source_schema_check(spark, broken, False).collect()}
    assert report[("populacao", "populacao")] == "missing"
