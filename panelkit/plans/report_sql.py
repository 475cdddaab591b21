"""Reference SQL (DuckDB dialect) for the quality reports and panel analyses.

Each constant states what one report returns, over views named after the
source tables; tests run it in DuckDB and compare the multisets of rows.
"""

from panelkit.plans.education_sql import (
    GOLD_BALANCED_COMPLETE_CASES_SQL,
    SILVER_PANEL_SQL,
    YEARS,
    _DROPOUT,
    _ENROLMENT,
    _GDP,
    _MISSING,
    _PANEL_COLUMNS,
    _SCORES,
    _SPENDING,
    _SPINE,
)

_LOADED = ("populacao", "pib_municipio", "despesas_funcao", "matriculas_etapa")
_DATED = ("populacao", "pib_municipio", "despesas_funcao", "matriculas_etapa", "ideb_municipio",
          "indicadores_educacionais")

LATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, ano, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE atualizado_em >= make_timestamptz(CAST(ano + 2 AS BIGINT), 1, 1, 0, 0, 0, 'UTC'))
           AS late_rows,
       MAX(atualizado_em) AS max_atualizado_em
FROM {t} GROUP BY ano"""
    for t in _LOADED
)

SOURCE_YEAR_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, ano, COUNT(*) AS rows, COUNT(DISTINCT id_municipio) AS municipalities "
    f"FROM {t} GROUP BY ano"
    for t in _DATED
)

_SLICES = {
    "populacao": f"SELECT * FROM populacao WHERE ano IN {YEARS}",
    "pib_municipio": f"SELECT * FROM pib_municipio WHERE ano IN {YEARS}",
    "despesas_funcao": f"SELECT * FROM despesas_funcao WHERE ano IN {YEARS} AND estagio = 'Despesas Pagas' "
    "AND conta = 'Educação'",
    "matriculas_etapa": f"SELECT * FROM matriculas_etapa WHERE ano IN {YEARS} AND rede = 'Municipal' "
    "AND starts_with(etapa_ensino, 'Ensino Fundamental')",
    "ideb_municipio": f"SELECT * FROM ideb_municipio WHERE ano IN {YEARS} AND ensino = 'fundamental' "
    "AND rede = 'municipal'",
    "indicadores_educacionais": f"SELECT * FROM indicadores_educacionais WHERE ano IN {YEARS} "
    "AND rede = 'municipal' AND localizacao = 'total'",
}

_REASONS = {
    "populacao": "CASE WHEN v = 0 THEN 'zero' WHEN v < 0 THEN 'negative' END",
    "pib": "CASE WHEN v = 0 THEN 'zero' WHEN v < 0 THEN 'negative' END",
    "valor": "CASE WHEN TRY_CAST(round(v) AS BIGINT) IS NULL THEN 'out_of_range' WHEN v < 0 THEN 'negative' "
    "WHEN v < 0.5 THEN 'rounds_to_zero' END",
    "quantidade_matricula": "CASE WHEN v < 0 THEN 'negative' END",
    "ideb": "CASE WHEN v < 0 THEN 'negative' WHEN v > 10 THEN 'above_max' END",
    "taxa_abandono_ef_anos_iniciais": "CASE WHEN v < 0 THEN 'negative' END",
    "taxa_abandono_ef_anos_finais": "CASE WHEN v < 0 THEN 'negative' END",
}
_MEASURES = (
    ("populacao", "populacao"),
    ("pib_municipio", "pib"),
    ("despesas_funcao", "valor"),
    ("matriculas_etapa", "quantidade_matricula"),
    ("ideb_municipio", "ideb"),
    ("indicadores_educacionais", "taxa_abandono_ef_anos_iniciais"),
    ("indicadores_educacionais", "taxa_abandono_ef_anos_finais"),
)

_CHECKS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, id_municipio, ano, '{m}' AS measure, v AS raw_value,
       (v IS NULL OR isnan(v)) AS missing,
       CASE WHEN v IS NULL OR isnan(v) THEN NULL ELSE {_REASONS[m]} END AS reason
FROM (SELECT id_municipio, ano, CAST({m} AS DOUBLE) AS v FROM ({_SLICES[t]}))"""
    for t, m in _MEASURES
)

VALIDATION_NULL_REPORT_SQL = f"""SELECT measure, ano, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE missing) AS raw_missing,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
       COUNT(*) FILTER (WHERE NOT missing AND reason IS NULL) AS valid
FROM ({_CHECKS}) GROUP BY measure, ano"""

INVALID_VALUE_QUARANTINE_SQL = f"""SELECT source, id_municipio, ano, measure, raw_value, reason
FROM ({_CHECKS}) WHERE reason IS NOT NULL"""

_CLEAN = {
    "clean_population_spine": f"WITH {_SPINE} SELECT id_municipio, ano FROM spine",
    "clean_gdp": f"WITH {_GDP} SELECT id_municipio, ano FROM gdp",
    "clean_spending": f"WITH {_SPENDING} SELECT id_municipio, ano FROM spending",
    "clean_enrolment_sum": f"WITH {_ENROLMENT} SELECT id_municipio, ano FROM enrolment",
    "clean_scores_pivot": f"WITH {_SCORES} SELECT id_municipio, ano FROM scores",
    "clean_dropout": f"WITH {_DROPOUT} SELECT id_municipio, ano FROM dropout",
    "municipality_name_dimension": "SELECT id_municipio, CAST(NULL AS BIGINT) AS ano FROM diretorio_municipio",
}

JOIN_KEY_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, id_municipio, ano, COUNT(*) AS n_rows FROM ({sql}) "
    "WHERE id_municipio IS NOT NULL GROUP BY id_municipio, ano HAVING COUNT(*) > 1"
    for name, sql in _CLEAN.items()
)

SPINE_ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, f.id_municipio, f.ano, COUNT(*) AS n_rows FROM ({sql}) f
WHERE f.id_municipio IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({_CLEAN['clean_population_spine']}) s WHERE s.id_municipio = f.id_municipio AND s.ano = f.ano)
GROUP BY f.id_municipio, f.ano"""
    for name, sql in _CLEAN.items()
    if name not in ("clean_population_spine", "municipality_name_dimension")
)

PANEL_ROW_MULTIPLICATION_SQL = f"""WITH s AS (
    SELECT id_municipio, ano, COUNT(*) AS spine_rows FROM ({_CLEAN['clean_population_spine']})
    WHERE id_municipio IS NOT NULL GROUP BY id_municipio, ano),
p AS (SELECT id_municipio, ano, COUNT(*) AS panel_rows FROM ({SILVER_PANEL_SQL})
    WHERE id_municipio IS NOT NULL GROUP BY id_municipio, ano)
SELECT s.id_municipio, s.ano, s.spine_rows, p.panel_rows FROM s JOIN p USING (id_municipio, ano)
WHERE p.panel_rows > s.spine_rows"""

POPULATION_REVISION_CONFLICTS_SQL = """WITH latest AS (
    SELECT id_municipio, ano, populacao AS latest_populacao FROM populacao WHERE id_municipio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_municipio, ano
                               ORDER BY atualizado_em DESC, populacao DESC NULLS LAST) = 1),
agg AS (
    SELECT id_municipio, ano, COUNT(*) AS n_rows, COUNT(DISTINCT populacao) AS n_values,
           MIN(populacao) AS min_populacao, MAX(populacao) AS max_populacao
    FROM populacao WHERE id_municipio IS NOT NULL GROUP BY id_municipio, ano)
SELECT a.id_municipio, a.ano, a.n_rows, a.n_values, a.min_populacao, a.max_populacao, l.latest_populacao
FROM agg a JOIN latest l USING (id_municipio, ano) WHERE a.n_values >= 2"""

_EXPECTED_LABELS = (
    ("despesas_funcao", "estagio", "Despesas Pagas"),
    ("despesas_funcao", "conta", "Educação"),
    ("matriculas_etapa", "rede", "Municipal"),
    ("ideb_municipio", "ensino", "fundamental"),
    ("ideb_municipio", "rede", "municipal"),
    ("ideb_municipio", "anos_escolares", "iniciais (1-5)"),
    ("ideb_municipio", "anos_escolares", "finais (6-9)"),
    ("indicadores_educacionais", "rede", "municipal"),
    ("indicadores_educacionais", "localizacao", "total"),
)


def _fold(x: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({x})), '\\s+', ' ', 'g'))"


LABEL_VARIANT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{e}' AS expected, {c} AS found, COUNT(*) AS n_rows
FROM {t} WHERE {c} IS NOT NULL AND {c} <> '{e}' AND {_fold(c)} = {_fold(repr(e))}
GROUP BY {c}"""
    for t, c, e in _EXPECTED_LABELS
)

STATE_YEAR_SUMMARY_SQL = f"""SELECT sigla_uf, ano, COUNT(DISTINCT id_municipio) AS municipalities,
       CAST(SUM(populacao) AS BIGINT) AS populacao_total, CAST(SUM(pib) AS BIGINT) AS pib_total,
       CAST(SUM(gastos_educacao) AS BIGINT) AS gastos_total,
       CAST(SUM(quantidade_matricula) AS BIGINT) AS matricula_total,
       AVG(ideb_iniciais) AS ideb_iniciais_mean, AVG(ideb_finais) AS ideb_finais_mean,
       COUNT(*) FILTER (WHERE NOT ({_MISSING})) AS complete_rows
FROM ({SILVER_PANEL_SQL}) GROUP BY sigla_uf, ano"""

ENROLMENT_WEIGHTED_STATE_IDEB_SQL = f"""SELECT sigla_uf, ano, COUNT(*) AS n_rows,
       CAST(SUM(quantidade_matricula) AS BIGINT) AS weight_total,
       CASE WHEN SUM(quantidade_matricula) <> 0
            THEN SUM(ideb_iniciais * quantidade_matricula) / SUM(quantidade_matricula) END AS ideb_iniciais_weighted
FROM ({GOLD_BALANCED_COMPLETE_CASES_SQL}) GROUP BY sigla_uf, ano"""

MUNICIPALITY_CHANGE_SQL = f"""SELECT id_municipio,
       MAX(sigla_uf) FILTER (WHERE ano = 2019) AS sigla_uf,
       MAX(pib_per_capita) FILTER (WHERE ano = 2019) - MAX(pib_per_capita) FILTER (WHERE ano = 2017)
           AS d_pib_per_capita,
       MAX(gasto_por_aluno) FILTER (WHERE ano = 2019) - MAX(gasto_por_aluno) FILTER (WHERE ano = 2017)
           AS d_gasto_por_aluno,
       MAX(ideb_iniciais) FILTER (WHERE ano = 2019) - MAX(ideb_iniciais) FILTER (WHERE ano = 2017)
           AS d_ideb_iniciais,
       MAX(ideb_finais) FILTER (WHERE ano = 2019) - MAX(ideb_finais) FILTER (WHERE ano = 2017) AS d_ideb_finais
FROM ({GOLD_BALANCED_COMPLETE_CASES_SQL}) WHERE id_municipio IS NOT NULL
GROUP BY id_municipio
HAVING COUNT(*) FILTER (WHERE ano = 2017) = 1 AND COUNT(*) FILTER (WHERE ano = 2019) = 1"""

IDEB_TOP10_BY_STATE_SQL = f"""WITH best AS (
    SELECT sigla_uf, id_municipio, MAX(ideb_iniciais) AS ideb_iniciais, MAX(nome) AS nome
    FROM ({SILVER_PANEL_SQL})
    WHERE ano = 2019 AND id_municipio IS NOT NULL AND sigla_uf IS NOT NULL AND ideb_iniciais IS NOT NULL
    GROUP BY sigla_uf, id_municipio),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY sigla_uf ORDER BY ideb_iniciais DESC, id_municipio)
                          AS INTEGER) AS rank FROM best)
SELECT sigla_uf, rank, id_municipio, nome, ideb_iniciais FROM ranked WHERE rank <= 10"""

GDP_PER_CAPITA_DECILES_SQL = f"""SELECT id_municipio, ano, pib_per_capita,
       CAST(ntile(10) OVER (PARTITION BY ano ORDER BY pib_per_capita, id_municipio) AS INTEGER) AS decile
FROM ({GOLD_BALANCED_COMPLETE_CASES_SQL})"""

SPENDING_OUTLIERS_SQL = f"""WITH r AS (
    SELECT id_municipio, sigla_uf, ano, gasto_por_aluno FROM ({SILVER_PANEL_SQL})
    WHERE gasto_por_aluno IS NOT NULL AND sigla_uf IS NOT NULL),
m AS (SELECT sigla_uf, ano, median(gasto_por_aluno) AS state_median FROM r GROUP BY sigla_uf, ano)
SELECT r.id_municipio, r.sigla_uf, r.ano, r.gasto_por_aluno, m.state_median
FROM r JOIN m USING (sigla_uf, ano) WHERE r.gasto_por_aluno > 3 * m.state_median"""

ENROLMENT_HEAVY_HITTERS_SQL = """SELECT id_municipio, COUNT(*) AS est_rows FROM matriculas_etapa
GROUP BY id_municipio HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM matriculas_etapa)"""

_STAGES = (
    ("Educação Infantil - Creche", "creche"),
    ("Educação Infantil - Pré-Escola", "pre_escola"),
    ("Ensino Fundamental - Anos Iniciais", "fund_iniciais"),
    ("Ensino Fundamental - Anos Finais", "fund_finais"),
    ("Ensino Médio", "medio"),
    ("EJA", "eja"),
)
_STAGE_CASE = "CASE " + " ".join(f"WHEN starts_with(etapa_ensino, '{p}') THEN '{n}'" for p, n in _STAGES) + " END"

ENROLMENT_STAGE_PIVOT_SQL = (
    "WITH s AS (SELECT id_municipio, sigla_uf, ano, "
    f"{_STAGE_CASE} AS stage, "
    "CASE WHEN quantidade_matricula >= 0 THEN quantidade_matricula END AS n "
    "FROM matriculas_etapa WHERE rede = 'Municipal')\n"
    "SELECT id_municipio, sigla_uf, ano, "
    + ", ".join(f"CAST(SUM(n) FILTER (WHERE stage = '{n}') AS BIGINT) AS {n}" for _, n in _STAGES)
    + "\nFROM s WHERE stage IS NOT NULL GROUP BY id_municipio, sigla_uf, ano"
)

DROPOUT_LOCATION_GAP_SQL = """WITH r AS (
    SELECT id_municipio, ano, localizacao,
           CASE WHEN NOT isnan(taxa_abandono_ef_anos_iniciais) AND taxa_abandono_ef_anos_iniciais >= 0
                THEN taxa_abandono_ef_anos_iniciais END AS rate
    FROM indicadores_educacionais WHERE rede = 'municipal' AND localizacao IN ('rural', 'urbana')),
g AS (SELECT id_municipio, ano, AVG(rate) FILTER (WHERE localizacao = 'rural') AS rural_rate,
             AVG(rate) FILTER (WHERE localizacao = 'urbana') AS urban_rate
      FROM r GROUP BY id_municipio, ano)
SELECT id_municipio, ano, rural_rate, urban_rate, rural_rate - urban_rate AS gap FROM g
WHERE rural_rate IS NOT NULL AND urban_rate IS NOT NULL"""

_VALID_AMOUNT = "CASE WHEN NOT isnan(valor) AND valor >= 0 THEN valor END"

EDUCATION_SPENDING_SHARE_SQL = f"""WITH g AS (
    SELECT id_municipio, ano,
           SUM({_VALID_AMOUNT}) FILTER (WHERE conta = 'Educação') AS educacao,
           SUM({_VALID_AMOUNT}) FILTER (WHERE conta = 'Total Despesas') AS total
    FROM despesas_funcao WHERE estagio = 'Despesas Pagas' GROUP BY id_municipio, ano)
SELECT id_municipio, ano, educacao, total,
       CASE WHEN total > 0 AND educacao IS NOT NULL THEN round(100.0 * educacao / total * 100) / 100 END AS share_pct
FROM g"""

SPENDING_STAGE_FUNNEL_SQL = f"""WITH g AS (
    SELECT id_municipio, ano,
           SUM({_VALID_AMOUNT}) FILTER (WHERE estagio = 'Despesas Empenhadas') AS empenhado,
           SUM({_VALID_AMOUNT}) FILTER (WHERE estagio = 'Despesas Liquidadas') AS liquidado,
           SUM({_VALID_AMOUNT}) FILTER (WHERE estagio = 'Despesas Pagas') AS pago
    FROM despesas_funcao WHERE conta = 'Educação' GROUP BY id_municipio, ano)
SELECT id_municipio, ano, empenhado, liquidado, pago,
       CASE WHEN empenhado > 0 AND pago IS NOT NULL THEN round(pago / empenhado * 100) / 100 END AS paid_ratio
FROM g"""

IDEB_TREND_SLOPE_SQL = """WITH y AS (
    SELECT id_municipio, ano, MAX(ideb) AS ideb FROM ideb_municipio
    WHERE ensino = 'fundamental' AND rede = 'municipal' AND anos_escolares = 'iniciais (1-5)'
      AND id_municipio IS NOT NULL AND NOT isnan(ideb) AND ideb BETWEEN 0 AND 10
    GROUP BY id_municipio, ano)
SELECT id_municipio, COUNT(*) AS n_years, MIN(ano) AS first_ano, MAX(ano) AS last_ano,
       regr_slope(ideb, CAST(ano AS DOUBLE)) AS slope
FROM y GROUP BY id_municipio HAVING COUNT(*) >= 3"""

_CUTOFF = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
_OLD_SOURCES = ",\n".join(
    f"old_{t} AS (SELECT * FROM {t} WHERE atualizado_em < {_CUTOFF})" for t in _LOADED
)
_OLD_PANEL = SILVER_PANEL_SQL
for _t in _LOADED:
    _OLD_PANEL = _OLD_PANEL.replace(f"FROM {_t}\n", f"FROM old_{_t}\n").replace(f"FROM {_t} ", f"FROM old_{_t} ")

PANEL_CHANGE_CAPTURE_SQL = f"""WITH {_OLD_SOURCES},
new_rows AS ({SILVER_PANEL_SQL}),
old_rows AS ({_OLD_PANEL}),
added AS (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows),
removed AS (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
SELECT {_PANEL_COLUMNS}, 'added' AS change FROM added
UNION ALL
SELECT {_PANEL_COLUMNS}, 'removed' AS change FROM removed"""

IDEB_TARGET_ATTAINMENT_SQL = """
WITH best AS (
  SELECT id_municipio, sigla_uf, ano, anos_escolares,
         MAX(ideb) FILTER (ideb BETWEEN 0 AND 10) AS score, MAX(projecao) FILTER (projecao BETWEEN 0 AND 10) AS target
  FROM ideb_municipio
  WHERE ensino = 'fundamental' AND rede = 'municipal' AND anos_escolares IN ('iniciais (1-5)', 'finais (6-9)')
    AND id_municipio IS NOT NULL
  GROUP BY ALL)
SELECT sigla_uf, ano, anos_escolares,
       COUNT(*) FILTER (score IS NOT NULL AND target IS NOT NULL) AS compared,
       COUNT(*) FILTER (score >= target) AS met,
       COUNT(*) FILTER (score IS NULL OR target IS NULL) AS not_compared,
       met / NULLIF(compared, 0) AS met_share
FROM best GROUP BY ALL
"""
