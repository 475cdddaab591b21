"""Reference SQL (DuckDB dialect) for the study's queries, used to test the Spark plans.

Each constant states in plain SQL what one query returns, over views named
after the source tables.  Tests run it in DuckDB and compare the multisets.
"""

YEARS = "(2017, 2019)"

# Validation rules as SQL expressions.
SPENDING_UNITS = "TRY_CAST(round(valor) AS BIGINT)"

_SPINE = f"""spine AS (
    SELECT id_municipio, sigla_uf, ano, CASE WHEN populacao > 0 THEN populacao END AS populacao
    FROM populacao WHERE ano IN {YEARS})"""

_GDP = f"""gdp AS (
    SELECT id_municipio, ano, CASE WHEN pib > 0 THEN pib END AS pib
    FROM pib_municipio WHERE ano IN {YEARS})"""

_SPENDING = f"""spending AS (
    SELECT id_municipio, sigla_uf, ano,
           CASE WHEN {SPENDING_UNITS} > 0 THEN {SPENDING_UNITS} END AS valor
    FROM despesas_funcao
    WHERE ano IN {YEARS} AND estagio = 'Despesas Pagas' AND conta = 'Educação')"""

_ENROLMENT = f"""enrolment AS (
    SELECT id_municipio, sigla_uf, ano,
           CAST(SUM(CASE WHEN quantidade_matricula >= 0 THEN quantidade_matricula END) AS BIGINT)
               AS quantidade_matricula
    FROM matriculas_etapa
    WHERE ano IN {YEARS} AND rede = 'Municipal' AND starts_with(etapa_ensino, 'Ensino Fundamental')
    GROUP BY id_municipio, sigla_uf, ano)"""

_SCORES = f"""scores AS (
    SELECT id_municipio, sigla_uf, ano,
           MAX(CASE WHEN anos_escolares = 'iniciais (1-5)' AND NOT isnan(ideb) AND ideb BETWEEN 0 AND 10
                    THEN ideb END) AS ideb_iniciais,
           MAX(CASE WHEN anos_escolares = 'finais (6-9)' AND NOT isnan(ideb) AND ideb BETWEEN 0 AND 10
                    THEN ideb END) AS ideb_finais
    FROM ideb_municipio
    WHERE ano IN {YEARS} AND ensino = 'fundamental' AND rede = 'municipal'
    GROUP BY id_municipio, sigla_uf, ano)"""

_DROPOUT = f"""dropout AS (
    SELECT id_municipio, ano,
           CASE WHEN NOT isnan(taxa_abandono_ef_anos_iniciais) AND taxa_abandono_ef_anos_iniciais >= 0
                THEN taxa_abandono_ef_anos_iniciais END AS taxa_abandono_ef_anos_iniciais,
           CASE WHEN NOT isnan(taxa_abandono_ef_anos_finais) AND taxa_abandono_ef_anos_finais >= 0
                THEN taxa_abandono_ef_anos_finais END AS taxa_abandono_ef_anos_finais
    FROM indicadores_educacionais
    WHERE ano IN {YEARS} AND rede = 'municipal' AND localizacao = 'total')"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 AND {num} IS NOT NULL THEN round(CAST({num} AS DOUBLE) / {den} * 100) / 100 END"


BRONZE_POPULATION_SQL = f"SELECT id_municipio, sigla_uf, ano, populacao FROM populacao WHERE ano IN {YEARS}"

BRONZE_GDP_SQL = f"SELECT id_municipio, ano, pib FROM pib_municipio WHERE ano IN {YEARS}"

BRONZE_SPENDING_SQL = f"""SELECT id_municipio, sigla_uf, ano, valor FROM despesas_funcao
WHERE ano IN {YEARS} AND estagio = 'Despesas Pagas' AND conta = 'Educação'"""

BRONZE_ENROLMENT_SQL = f"""SELECT id_municipio, sigla_uf, ano, CAST(SUM(quantidade_matricula) AS BIGINT) AS quantidade_matricula
FROM matriculas_etapa
WHERE ano IN {YEARS} AND rede = 'Municipal' AND starts_with(etapa_ensino, 'Ensino Fundamental')
GROUP BY id_municipio, sigla_uf, ano"""

BRONZE_SCORES_SQL = f"""SELECT id_municipio, sigla_uf, ano, anos_escolares, ideb FROM ideb_municipio
WHERE ano IN {YEARS} AND ensino = 'fundamental' AND rede = 'municipal'"""

BRONZE_DROPOUT_SQL = f"""SELECT id_municipio, ano, taxa_abandono_ef_anos_iniciais, taxa_abandono_ef_anos_finais
FROM indicadores_educacionais WHERE ano IN {YEARS} AND rede = 'municipal' AND localizacao = 'total'"""

CLEAN_POPULATION_SQL = f"WITH {_SPINE} SELECT * FROM spine"
NAME_DIMENSION_SQL = "SELECT id_municipio, nome FROM diretorio_municipio"
CLEAN_GDP_SQL = f"WITH {_GDP} SELECT * FROM gdp"
CLEAN_SPENDING_SQL = f"WITH {_SPENDING} SELECT * FROM spending"
CLEAN_ENROLMENT_SQL = f"WITH {_ENROLMENT} SELECT * FROM enrolment"
CLEAN_SCORES_SQL = f"WITH {_SCORES} SELECT * FROM scores"
CLEAN_DROPOUT_SQL = f"WITH {_DROPOUT} SELECT * FROM dropout"

GDP_PER_CAPITA_SQL = f"""WITH {_SPINE}, {_GDP}
SELECT s.id_municipio, s.ano, s.populacao, g.pib, {_ratio('g.pib', 's.populacao')} AS pib_per_capita
FROM spine s LEFT JOIN gdp g ON g.id_municipio = s.id_municipio AND g.ano = s.ano"""

SPENDING_PER_STUDENT_SQL = f"""WITH {_SPENDING}, {_ENROLMENT}
SELECT s.id_municipio, s.ano, s.valor, e.quantidade_matricula,
       {_ratio('s.valor', 'e.quantidade_matricula')} AS gasto_por_aluno
FROM spending s JOIN enrolment e ON e.id_municipio = s.id_municipio AND e.ano = s.ano"""

_PANEL_SELECT = f"""SELECT s.id_municipio, s.sigla_uf, s.ano, s.populacao, d.nome, g.pib,
       sp.valor AS gastos_educacao, e.quantidade_matricula, sc.ideb_iniciais, sc.ideb_finais,
       dr.taxa_abandono_ef_anos_iniciais, dr.taxa_abandono_ef_anos_finais,
       {_ratio('g.pib', 's.populacao')} AS pib_per_capita,
       {_ratio('sp.valor', 'e.quantidade_matricula')} AS gasto_por_aluno
FROM spine s
LEFT JOIN diretorio_municipio d ON d.id_municipio = s.id_municipio
LEFT JOIN gdp g ON g.id_municipio = s.id_municipio AND g.ano = s.ano
LEFT JOIN spending sp ON sp.id_municipio = s.id_municipio AND sp.ano = s.ano
LEFT JOIN enrolment e ON e.id_municipio = s.id_municipio AND e.ano = s.ano
LEFT JOIN scores sc ON sc.id_municipio = s.id_municipio AND sc.ano = s.ano
LEFT JOIN dropout dr ON dr.id_municipio = s.id_municipio AND dr.ano = s.ano"""

_PANEL_CTES = f"{_SPINE},\n{_GDP},\n{_SPENDING},\n{_ENROLMENT},\n{_SCORES},\n{_DROPOUT}"

SILVER_PANEL_SQL = f"WITH {_PANEL_CTES}\n{_PANEL_SELECT}"

PANEL_ALL_YEARS_SQL = SILVER_PANEL_SQL.replace(f"ano IN {YEARS}", "TRUE")

_MISSING = " OR ".join(
    [
        "gastos_educacao IS NULL",
        "quantidade_matricula IS NULL",
        "ideb_iniciais IS NULL OR isnan(ideb_iniciais)",
        "ideb_finais IS NULL OR isnan(ideb_finais)",
        "taxa_abandono_ef_anos_iniciais IS NULL OR isnan(taxa_abandono_ef_anos_iniciais)",
        "taxa_abandono_ef_anos_finais IS NULL OR isnan(taxa_abandono_ef_anos_finais)",
        "pib_per_capita IS NULL OR isnan(pib_per_capita)",
        "gasto_por_aluno IS NULL OR isnan(gasto_por_aluno)",
    ]
)

PANEL_COMPLETENESS_LABELS_SQL = f"""WITH {_PANEL_CTES},
panel AS ({_PANEL_SELECT}),
facts AS (
    SELECT id_municipio, MAX(CASE WHEN {_MISSING} THEN 1 ELSE 0 END) AS gaps, COUNT(DISTINCT ano) AS periods
    FROM panel GROUP BY id_municipio)
SELECT p.*, CASE WHEN f.gaps = 1 THEN 'incomplete' WHEN f.periods = 2 THEN 'complete' ELSE 'unbalanced' END AS class
FROM panel p JOIN facts f ON f.id_municipio IS NOT DISTINCT FROM p.id_municipio"""

_PANEL_COLUMNS = (
    "id_municipio, sigla_uf, ano, populacao, nome, pib, gastos_educacao, quantidade_matricula, "
    "ideb_iniciais, ideb_finais, taxa_abandono_ef_anos_iniciais, taxa_abandono_ef_anos_finais, "
    "pib_per_capita, gasto_por_aluno"
)

GOLD_INCOMPLETE_CASES_SQL = (
    f"SELECT {_PANEL_COLUMNS} FROM ({PANEL_COMPLETENESS_LABELS_SQL}) WHERE class = 'incomplete'"
)
GOLD_NULL_FREE_ENTITIES_SQL = (
    f"SELECT {_PANEL_COLUMNS} FROM ({PANEL_COMPLETENESS_LABELS_SQL}) WHERE class <> 'incomplete'"
)
GOLD_BALANCED_COMPLETE_CASES_SQL = (
    f"SELECT {_PANEL_COLUMNS} FROM ({PANEL_COMPLETENESS_LABELS_SQL}) WHERE class = 'complete'"
)
GOLD_ROW_CONSERVATION_SQL = f"""SELECT COUNT(*) AS panel_rows,
       COUNT(*) FILTER (WHERE class = 'incomplete') AS incomplete_rows,
       COUNT(*) FILTER (WHERE class <> 'incomplete') AS null_free_rows,
       COUNT(*) FILTER (WHERE class = 'unbalanced') AS unbalanced_rows,
       TRUE AS conserved
FROM ({PANEL_COMPLETENESS_LABELS_SQL})"""

GOLD_SPLIT_COUNTS_SQL = f"""SELECT COUNT(*) FILTER (WHERE class = 'complete') AS complete_rows,
       COUNT(DISTINCT id_municipio) FILTER (WHERE class = 'complete') AS complete_entities,
       COUNT(*) FILTER (WHERE class = 'incomplete') AS incomplete_rows,
       COUNT(DISTINCT id_municipio) FILTER (WHERE class = 'incomplete') AS incomplete_entities
FROM ({PANEL_COMPLETENESS_LABELS_SQL})"""

RAW_SNAPSHOT_MANIFEST_SQL = """SELECT 'df_pop' AS table_name, COUNT(*) AS row_count FROM populacao
UNION ALL SELECT 'df_pib', COUNT(*) FROM pib_municipio
UNION ALL SELECT 'df_gastos_func', COUNT(*) FROM despesas_funcao
UNION ALL SELECT 'df_ensino_serie', COUNT(*) FROM matriculas_etapa
UNION ALL SELECT 'df_inep_ideb', COUNT(*) FROM ideb_municipio
UNION ALL SELECT 'df_indic_educ', COUNT(*) FROM indicadores_educacionais"""

BRONZE_MANIFEST_SQL = f"""SELECT 'bronze_df_pop' AS table_name, COUNT(*) AS row_count FROM ({BRONZE_POPULATION_SQL})
UNION ALL SELECT 'bronze_df_pib', COUNT(*) FROM ({BRONZE_GDP_SQL})
UNION ALL SELECT 'bronze_df_gastos_educ', COUNT(*) FROM ({BRONZE_SPENDING_SQL})
UNION ALL SELECT 'bronze_df_matriculas', COUNT(*) FROM ({BRONZE_ENROLMENT_SQL})
UNION ALL SELECT 'bronze_df_ideb', COUNT(*) FROM ({BRONZE_SCORES_SQL})
UNION ALL SELECT 'bronze_df_abandono', COUNT(*) FROM ({BRONZE_DROPOUT_SQL})"""

SPENDING_TABLE_SQL = "SELECT * FROM despesas_funcao"

SILVER_ROWS_PER_YEAR_SQL = f"SELECT ano, COUNT(*) AS row_count FROM ({SILVER_PANEL_SQL}) GROUP BY ano"

ENROLMENT_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM matriculas_etapa"

POPULATION_LATEST_SQL = """SELECT id_municipio, ano, sigla_uf, populacao, atualizado_em
FROM populacao WHERE id_municipio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_municipio, ano
                           ORDER BY atualizado_em DESC, populacao DESC NULLS LAST, sigla_uf DESC NULLS LAST) = 1"""

CLEAN_ENROLMENT_ALL_YEARS_SQL = CLEAN_ENROLMENT_SQL.replace(f"ano IN {YEARS}", "TRUE")


def balanced_panel_sql(years: tuple[int, ...]) -> str:
    """Complete cases over a year list: the all-years panel restricted to the years, then the split."""
    year_list = "(" + ", ".join(str(y) for y in years) + ")"
    labels = PANEL_COMPLETENESS_LABELS_SQL.replace(f"ano IN {YEARS}", f"ano IN {year_list}").replace(
        "WHEN f.periods = 2", f"WHEN f.periods = {len(years)}"
    )
    return f"SELECT {_PANEL_COLUMNS} FROM ({labels}) WHERE class = 'complete'"


BALANCED_PANEL_FIVE_YEARS_SQL = balanced_panel_sql((2013, 2015, 2017, 2019, 2021))

# Years in which every panel source holds rows of its slice.
_COMMON_YEARS = """(SELECT ano FROM populacao
    INTERSECT SELECT ano FROM pib_municipio
    INTERSECT SELECT ano FROM despesas_funcao WHERE estagio = 'Despesas Pagas' AND conta = 'Educação'
    INTERSECT SELECT ano FROM matriculas_etapa
        WHERE rede = 'Municipal' AND starts_with(etapa_ensino, 'Ensino Fundamental')
    INTERSECT SELECT ano FROM ideb_municipio WHERE ensino = 'fundamental' AND rede = 'municipal'
    INTERSECT SELECT ano FROM indicadores_educacionais WHERE rede = 'municipal' AND localizacao = 'total')"""

COMMON_YEARS_LABELS_SQL = PANEL_COMPLETENESS_LABELS_SQL.replace(f"ano IN {YEARS}", f"ano IN {_COMMON_YEARS}").replace(
    "WHEN f.periods = 2", f"WHEN f.periods = (SELECT COUNT(*) FROM {_COMMON_YEARS})"
)

COMMON_YEARS_GOLD_SPLIT_COUNTS_SQL = f"""SELECT ano,
       COUNT(*) FILTER (WHERE class = 'complete') AS complete_rows,
       COUNT(DISTINCT id_municipio) FILTER (WHERE class = 'complete') AS complete_entities,
       COUNT(*) FILTER (WHERE class = 'incomplete') AS incomplete_rows,
       COUNT(DISTINCT id_municipio) FILTER (WHERE class = 'incomplete') AS incomplete_entities
FROM ({COMMON_YEARS_LABELS_SQL}) WHERE class <> 'unbalanced' GROUP BY ano"""

COMMON_YEARS_BALANCED_COMPLETE_CASES_SQL = (
    f"SELECT {_PANEL_COLUMNS} FROM ({COMMON_YEARS_LABELS_SQL}) WHERE class = 'complete'"
)
COMMON_YEARS_INCOMPLETE_CASES_SQL = f"SELECT {_PANEL_COLUMNS} FROM ({COMMON_YEARS_LABELS_SQL}) WHERE class = 'incomplete'"

_WHOLE = ("populacao", "pib", "gastos_educacao", "quantidade_matricula")
_FRACTIONAL = ("ideb_iniciais", "ideb_finais", "taxa_abandono_ef_anos_iniciais", "taxa_abandono_ef_anos_finais")


def _neighbour(measure: str, pick: str, side: str) -> str:
    return (
        f"(SELECT {pick}({{'y': h.ano, 'v': h.{measure}::DOUBLE}}) FROM history h "
        f"WHERE h.id_municipio = p.id_municipio AND h.ano {side} p.ano AND h.{measure} IS NOT NULL)"
    )


_NEIGHBOURS = ",\n  ".join(
    f"{_neighbour(c, 'MAX', '<')} AS b_{c}, {_neighbour(c, 'MIN', '>')} AS a_{c}" for c in _WHOLE + _FRACTIONAL
)
_LINES = ", ".join(
    f"b_{c}.v + (a_{c}.v - b_{c}.v) / (a_{c}.y - b_{c}.y) * (ano - b_{c}.y) AS l_{c}" for c in _WHOLE + _FRACTIONAL
)
_FILLED = ", ".join(
    [f"COALESCE({c}, ROUND(l_{c})::BIGINT) AS {c}" for c in _WHOLE] + [f"COALESCE({c}, l_{c}) AS {c}" for c in _FRACTIONAL]
)
_FILLED_COUNT = " + ".join(f"({c} IS NULL AND l_{c} IS NOT NULL)::BIGINT" for c in _WHOLE + _FRACTIONAL)

PANEL_GAP_INTERPOLATION_SQL = f"""
WITH panel AS ({PANEL_ALL_YEARS_SQL}),
history AS (SELECT id_municipio, ano, {", ".join(f"MAX({c}) AS {c}" for c in _WHOLE + _FRACTIONAL)}
            FROM panel WHERE id_municipio IS NOT NULL GROUP BY ALL),
near AS (SELECT p.*, {_NEIGHBOURS} FROM panel p WHERE ano IN {YEARS}),
lines AS (SELECT *, {_LINES} FROM near),
done AS (SELECT id_municipio, sigla_uf, ano, nome, {_FILLED}, {_FILLED_COUNT} AS filled FROM lines)
SELECT id_municipio, sigla_uf, ano, populacao, nome, pib, gastos_educacao, quantidade_matricula, ideb_iniciais, ideb_finais,
       taxa_abandono_ef_anos_iniciais, taxa_abandono_ef_anos_finais,
       CASE WHEN populacao > 0 THEN ROUND(pib::DOUBLE / populacao * 100) / 100 END AS pib_per_capita,
       CASE WHEN quantidade_matricula > 0
            THEN ROUND(gastos_educacao::DOUBLE / quantidade_matricula * 100) / 100 END AS gasto_por_aluno,
       filled
FROM done
"""
