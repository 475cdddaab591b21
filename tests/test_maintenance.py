"""Population merges and the row-conservation check, on small made-up tables with results worked out by hand."""

import datetime as dt
import re
from collections import Counter

import pytest

from panelkit.operators import completeness as C
from panelkit.plans.maintenance import enrolment_exact_dedup, upsert_population

SCHEMA = "id_municipio string, ano long, sigla_uf string, populacao long, atualizado_em timestamp"


def _row(name, year, people, loaded):
    return (name, year, "AA", people, dt.datetime(loaded, 1, 1))


FIRST = [_row("1", 2017, 100, 2018), _row("1", 2017, 110, 2018), _row("2", 2019, 50, 2020), _row(None, 2017, 9, 2018)]
SECOND = [_row("1", 2017, 90, 2024), _row("3", 2017, None, 2018), _row(None, 2017, 9, 2018), _row(None, 2017, 8, 2018)]
MERGED = [("1", 2017, 90), ("2", 2019, 50), ("3", 2017, None)]


@pytest.mark.parametrize("order", [(FIRST, SECOND, SECOND), (SECOND, FIRST, FIRST)])
def test_latest_load_wins_in_any_order_and_repeats_change_nothing(spark, scratch, order):
    table, rejects = f"{scratch}/table", f"{scratch}/rejects"
    for rows in order:
        upsert_population(spark, table, spark.createDataFrame(rows, SCHEMA), rejects)
    got = spark.read.parquet(table).select("id_municipio", "ano", "populacao").collect()
    assert sorted(map(tuple, got)) == MERGED
    assert sorted(r.populacao for r in spark.read.parquet(rejects).collect()) == [8, 9]


def test_merge_leaves_other_years_files_alone(spark, scratch):
    table = f"{scratch}/table"
    upsert_population(spark, table, spark.createDataFrame(FIRST, SCHEMA), f"{scratch}/rejects")
    before = set(spark.read.parquet(f"{table}/ano=2019").inputFiles())
    upsert_population(spark, table, spark.createDataFrame(SECOND, SCHEMA), f"{scratch}/rejects")
    assert set(spark.read.parquet(f"{table}/ano=2019").inputFiles()) == before


def test_batch_of_rejected_rows_alone_stores_an_empty_table(spark, scratch):
    merged = upsert_population(spark, f"{scratch}/table", spark.createDataFrame(FIRST[3:], SCHEMA), f"{scratch}/rejects")
    assert merged.count() == 0


def test_lost_row_fails_the_conservation_check(spark):
    panel = spark.createDataFrame([("1", 2017, 1.0), ("1", 2019, 1.0), (None, 2017, None)], "id string, ano long, v double")
    labelled = C.classify(panel, "id", "ano", ["v"], 2)
    assert sorted((r["class"] for r in labelled.collect())) == ["complete", "complete", "incomplete"]
    assert C.require_conserved(C.conservation_counts(panel, labelled)).first().conserved
    with pytest.raises(AssertionError):
        C.require_conserved(C.conservation_counts(panel, labelled.where("ano <> 2019")))


def test_exact_repeats_are_removed_without_moving_labels(spark, scratch, capsys):
    schema = "id_municipio string, sigla_uf string, ano long, rede string, etapa_ensino string, quantidade_matricula long, " \
             "atualizado_em timestamp"
    loaded = dt.datetime(2020, 1, 1)
    rows = [
        ("1", "AA", 2019, "Municipal", "Creche", 5, loaded),
        ("1", "AA", 2019, "Municipal ", "Creche", 5, loaded),
        ("1", "AA", 2019, None, "Creche", 5, loaded),
        ("1", "AA", 2019, None, None, 5, loaded),
        ("1", "AA", 2019, "", None, 5, loaded),
        ("1", "AA", 2019, "Municipal", "Creche", 5, loaded + dt.timedelta(microseconds=1)),
        (None, None, None, None, None, None, None),
    ]
    spark.createDataFrame(rows * 3, schema).repartition(4).write.parquet(f"{scratch}/matriculas_etapa.parquet")
    found = enrolment_exact_dedup(spark, scratch)
    assert Counter(map(tuple, found.collect())) == Counter(rows)
    found.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("rede#" in columns or "etapa_ensino#" in columns for columns in moved)


def test_no_enrolment_rows_give_none(spark, scratch):
    empty = spark.createDataFrame([], "rede string, etapa_ensino string, ano long")
    empty.write.parquet(f"{scratch}/matriculas_etapa.parquet")
    found = enrolment_exact_dedup(spark, scratch)
    assert found.columns == empty.columns and found.count() == 0
