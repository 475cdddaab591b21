"""Reference SQL (DuckDB dialect) for the panel of settled revisions and the history of values."""

from panelkit.plans.education_sql import SPENDING_UNITS, YEARS, _DROPOUT, _SCORES, _ratio


def _latest(value: str, valid: str) -> str:
    return f"first({value} ORDER BY atualizado_em DESC, {value} DESC) FILTER (WHERE {valid})"


RESOLVED_PANEL_SQL = f"""WITH {_SCORES}, {_DROPOUT},
s AS (SELECT id_municipio, ano, {_latest('sigla_uf', 'sigla_uf IS NOT NULL')} AS sigla_uf,
             {_latest('populacao', 'populacao > 0')} AS populacao
      FROM populacao WHERE ano IN {YEARS} AND id_municipio IS NOT NULL GROUP BY ALL),
g AS (SELECT id_municipio, ano, {_latest('pib', 'pib > 0')} AS pib FROM pib_municipio GROUP BY ALL),
p AS (SELECT id_municipio, ano, {_latest(SPENDING_UNITS, f'{SPENDING_UNITS} > 0')} AS gastos_educacao
      FROM despesas_funcao WHERE estagio = 'Despesas Pagas' AND conta = 'Educação' GROUP BY ALL),
e AS (SELECT id_municipio, ano, CAST(SUM(quantidade_matricula) FILTER (WHERE quantidade_matricula >= 0) AS BIGINT) AS quantidade_matricula
      FROM (SELECT DISTINCT * FROM matriculas_etapa)
      WHERE rede = 'Municipal' AND starts_with(etapa_ensino, 'Ensino Fundamental') GROUP BY id_municipio, ano),
q AS (SELECT id_municipio, ano, MAX(ideb_iniciais) AS ideb_iniciais, MAX(ideb_finais) AS ideb_finais FROM scores GROUP BY ALL),
r AS (SELECT id_municipio, ano, MAX(taxa_abandono_ef_anos_iniciais) AS taxa_abandono_ef_anos_iniciais,
             MAX(taxa_abandono_ef_anos_finais) AS taxa_abandono_ef_anos_finais FROM dropout GROUP BY ALL)
SELECT s.id_municipio, s.sigla_uf, s.ano, s.populacao, d.nome, g.pib, p.gastos_educacao, e.quantidade_matricula,
       q.ideb_iniciais, q.ideb_finais, r.taxa_abandono_ef_anos_iniciais, r.taxa_abandono_ef_anos_finais,
       {_ratio('g.pib', 's.populacao')} AS pib_per_capita,
       {_ratio('p.gastos_educacao', 'e.quantidade_matricula')} AS gasto_por_aluno
FROM s LEFT JOIN diretorio_municipio d USING (id_municipio) LEFT JOIN g USING (id_municipio, ano)
LEFT JOIN p USING (id_municipio, ano) LEFT JOIN e USING (id_municipio, ano)
LEFT JOIN q USING (id_municipio, ano) LEFT JOIN r USING (id_municipio, ano)"""

# Spans are found by comparing every load with the last one before it; later maxima decide between equal load times.
VALUE_VERSION_HISTORY_SQL = """WITH rows AS (
    SELECT 'populacao' AS measure, id_municipio, ano, CAST(populacao AS DOUBLE) AS value, atualizado_em FROM populacao
    UNION ALL SELECT 'pib', id_municipio, ano, CAST(pib AS DOUBLE), atualizado_em FROM pib_municipio
    UNION ALL SELECT 'valor', id_municipio, ano, CASE WHEN NOT isnan(valor) THEN valor END, atualizado_em
    FROM despesas_funcao WHERE estagio = 'Despesas Pagas' AND conta = 'Educação'),
loads AS (SELECT measure, id_municipio, ano, atualizado_em, MAX(value) AS value FROM rows
          WHERE id_municipio IS NOT NULL GROUP BY measure, id_municipio, ano, atualizado_em),
starts AS (SELECT * FROM loads
           WINDOW w AS (PARTITION BY measure, id_municipio, ano ORDER BY atualizado_em)
           QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w)
SELECT measure, id_municipio, ano, row_number() OVER w AS version, value,
       atualizado_em AS valid_from, lead(atualizado_em) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY measure, id_municipio, ano ORDER BY atualizado_em)"""
