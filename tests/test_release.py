"""Releases change as a whole, and a failed run leaves stored tables as they were."""

import os
import shutil

import pytest

from panelkit.plans import education as E
from panelkit.plans import education_sql as Q
from panelkit.plans import layers as L
from panelkit.plans import maintenance as M
from panelkit.plans import release as R
from panelkit.plans import study as S
from panelkit.plans.quality import SchemaMismatch
from panelkit.sources.pointer import move_pointer, read_pointer
from tests.helpers import assert_same_rows, duckdb_rows, normalise


def test_release_holds_all_nine_tables(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    assert R.read_release(spark, scratch) == {}
    report = {r.table_name: r for r in R.full_refresh(spark, odd, scratch).collect()}
    tables = R.read_release(spark, scratch)
    assert list(report) == list(tables) == [*L.BRONZE_NAMES, L.SILVER_NAME, L.GOLD_COMPLETE, L.GOLD_INCOMPLETE]
    for name, sql in [("bronze_df_matriculas", Q.BRONZE_ENROLMENT_SQL), (L.SILVER_NAME, Q.SILVER_PANEL_SQL),
                      (L.GOLD_COMPLETE, Q.GOLD_BALANCED_COMPLETE_CASES_SQL), (L.GOLD_INCOMPLETE, Q.GOLD_INCOMPLETE_CASES_SQL)]:
        assert report[name].row_count == assert_same_rows(tables[name], sql, odd)
        ids = duckdb_rows(f"SELECT COUNT(DISTINCT id_municipio) FROM ({sql})", odd)[1]
        assert report[name].entities == ids[0][0]
    assert [tuple(r) for r in R.full_refresh(spark, odd, scratch).collect()] == [tuple(r) for r in report.values()]


def test_run_that_fails_at_its_last_table_keeps_the_old_release(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    R.full_refresh(spark, root, scratch)
    old = {name: normalise(map(tuple, df.collect())) for name, df in R.read_release(spark, scratch).items()}
    real = L.write_table

    def failing(df, path, *args, **settings):
        if L.GOLD_COMPLETE in path:
            raise OSError("disk full")
        return real(df, path, *args, **settings)

    monkeypatch.setattr(L, "write_table", failing)
    with pytest.raises(OSError):
        R.full_refresh(spark, os.path.join(data_dir, "odd"), scratch)
    assert {name: normalise(map(tuple, df.collect())) for name, df in R.read_release(spark, scratch).items()} == old


def test_pointer_moves_and_survives_a_broken_move(spark, scratch):
    schema, path = "name string, n int", f"{scratch}/pointer"
    assert read_pointer(spark, path, schema) == []
    for n in range(4):
        move_pointer(spark, path, [("a", n), ("b", n)], schema)
        assert sorted((r["name"], r.n) for r in read_pointer(spark, path, schema)) == [("a", n), ("b", n)]
    os.makedirs(f"{path}/place=0/_temporary")  # what a move that was stopped leaves
    shutil.copytree(f"{path}/place=1", f"{scratch}/copy")
    assert {r.n for r in read_pointer(spark, path, schema)} == {3}
    with pytest.raises(ValueError):
        move_pointer(spark, path, [], schema)


def test_failed_refresh_keeps_the_old_year(spark, data_dir, scratch):
    src = S.Sources(spark, os.path.join(data_dir, "sf0.001"))
    M.write_partitioned_silver(spark, src, scratch)
    old = normalise(map(tuple, M.read_partitioned_silver(spark, scratch).collect()))
    broken = src[S.GDP].selectExpr("id_municipio", "ano", "if(id_municipio > '', raise_error('lost'), pib) AS pib")
    with pytest.raises(Exception, match="lost"):
        M.refresh_years(spark, src.replace(**{S.GDP: broken}), scratch, [2017, 2019])
    assert normalise(map(tuple, M.read_partitioned_silver(spark, scratch).collect())) == old


def test_refresh_clears_a_year_that_the_sources_lost(spark, data_dir, scratch):
    src = S.Sources(spark, os.path.join(data_dir, "sf0.001"))
    M.write_partitioned_silver(spark, src, scratch)
    left = src.replace(**{S.POPULATION: src[S.POPULATION].where("ano <> 2019")})
    found = normalise(map(tuple, M.refresh_years(spark, left, scratch, [2017, 2019]).collect()))
    assert found == normalise(map(tuple, E.silver_panel(src, [2017]).collect()))
