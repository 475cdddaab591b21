"""SQL over source tables: same rows as the reference SQL, bound parameters, pushed-down filters."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.plans import education_sql as Q
from panelkit.plans import study as S
from panelkit.plans.analysis import sql_spending_by_function
from panelkit.sources import read_source, sql_source
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize(
    "sql, table",
    [
        (Q.BRONZE_POPULATION_SQL, S.POPULATION),
        (Q.BRONZE_GDP_SQL, S.GDP),
        (Q.BRONZE_SPENDING_SQL, S.SPENDING),
        (Q.BRONZE_SCORES_SQL, S.SCORES),
        (Q.BRONZE_DROPOUT_SQL, S.DROPOUT),
    ],
)
def test_sql_extracts_match_reference(spark, odd, sql, table):
    assert_same_rows(sql_source(spark, odd, sql, [table]), sql, odd)


def test_bound_parameters_and_pushdown(spark, odd):
    query = "SELECT id_municipio, ano, populacao FROM populacao WHERE ano = :year AND populacao > :least"
    got = sql_source(spark, odd, query, [S.POPULATION], {"year": 2019, "least": 0})
    want = read_source(spark, odd, S.POPULATION).filter((F.col("ano") == 2019) & (F.col("populacao") > 0))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select("id_municipio", "ano", "populacao").collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ano,2019)" in plan
    assert "ReadSchema: struct<id_municipio:string,ano:bigint,populacao:bigint>" in plan


def test_tables_join_by_name(spark, odd):
    query = """SELECT p.id_municipio, p.ano, d.nome FROM populacao p
               LEFT JOIN diretorio_municipio d ON p.id_municipio = d.id_municipio WHERE p.ano IN (2017, 2019)"""
    got = sql_source(spark, odd, query, [S.POPULATION, S.DIRECTORY])
    assert_same_rows(got, query, odd)


def test_views_of_the_user_stay_as_they_are(spark, odd):
    spark.range(3).createOrReplaceTempView(S.POPULATION)
    try:
        got = sql_source(spark, odd, "SELECT COUNT(*) AS n FROM populacao -- all rows", [S.POPULATION])
        assert got.first().n == read_source(spark, odd, S.POPULATION).count()
        assert spark.table(S.POPULATION).count() == 3
    finally:
        spark.catalog.dropTempView(S.POPULATION)


def test_spending_by_function_counts_finite_amounts_only(spark, scratch):
    rows = [
        ("1", "AA", 2017, "Despesas Pagas", "Saúde", 10.5),
        ("1", "AA", 2017, "Despesas Pagas", "Saúde", -0.5),
        ("2", "AA", 2017, "Despesas Pagas", "Saúde", float("nan")),
        ("3", "AA", 2017, "Despesas Pagas", "Saúde", float("-inf")),
        ("3", "AA", 2019, "Despesas Pagas", "saúde", None),
        ("3", "AA", 2018, "Despesas Pagas", "Saúde", 7.0),
        ("3", "AA", 2019, "Despesas Empenhadas", "Saúde", 7.0),
    ]
    schema = "id_municipio string, sigla_uf string, ano long, estagio string, conta string, valor double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/despesas_funcao.parquet")
    got = sorted(map(tuple, sql_spending_by_function(spark, scratch).collect()))
    assert got == [("AA", 2017, "Saúde", 3, 10.0), ("AA", 2019, "saúde", 1, None)]
