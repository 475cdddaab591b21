"""Layer jobs: writes, read-backs, overwrites and format checks."""

import os

import pytest
from pyspark.sql import functions as F

from panelkit.plans import education_sql as Q
from panelkit.plans import layers as L
from panelkit.plans import maintenance as M
from panelkit.plans import run
from panelkit.plans import study as S
from panelkit.sources import sinks
from tests.helpers import assert_same_rows, duckdb_rows, normalise


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _count(root, table):
    return duckdb_rows(f"SELECT COUNT(*) FROM {table}", root)[1][0][0]


def test_raw_snapshot_copies_every_row(spark, odd, scratch):
    first = {r.table_name: r.row_count for r in L.raw_snapshot(spark, odd, scratch).collect()}
    assert list(first) == list(L.RAW_NAMES.values())
    for source, name in L.RAW_NAMES.items():
        assert first[name] == _count(odd, source)
        back = spark.read.parquet(f"{scratch}/raw/{name}.parquet")
        assert back.schema == spark.read.parquet(f"{odd}/{source}.parquet").schema
    again = {r.table_name: r.row_count for r in L.raw_snapshot(spark, odd, scratch).collect()}
    assert again == first


def test_raw_snapshot_is_byte_exact(spark, odd, scratch):
    L.raw_snapshot(spark, odd, scratch)
    copy = spark.read.parquet(f"{scratch}/raw/df_gastos_func.parquet")
    src = spark.read.parquet(f"{odd}/despesas_funcao.parquet")
    assert copy.exceptAll(src).count() == 0 and src.exceptAll(copy).count() == 0


def test_bronze_ingestion_writes_both_roots(spark, odd, scratch):
    local, store = f"{scratch}/local", f"{scratch}/store"
    manifest = {r.table_name: r.row_count for r in L.bronze_ingestion(spark, odd, local, store).collect()}
    assert list(manifest) == list(L.BRONZE_NAMES)
    sqls = dict(
        zip(
            L.BRONZE_NAMES,
            [Q.BRONZE_POPULATION_SQL, Q.BRONZE_GDP_SQL, Q.BRONZE_SPENDING_SQL, Q.BRONZE_ENROLMENT_SQL,
             Q.BRONZE_SCORES_SQL, Q.BRONZE_DROPOUT_SQL],
        )
    )
    for name, sql in sqls.items():
        a = spark.read.parquet(f"{local}/{name}.parquet")
        b = spark.read.parquet(f"{store}/bronze/{name}.parquet")
        assert manifest[name] == assert_same_rows(a, sql, odd)
        assert_same_rows(b, sql, odd)
    rerun = {r.table_name: r.row_count for r in L.bronze_ingestion(spark, odd, local, store).collect()}
    assert rerun == manifest


def test_unknown_format_writes_nothing(spark, odd, scratch):
    target = f"{scratch}/never"
    with pytest.raises(ValueError):
        L.bronze_ingestion(spark, odd, target, target, fmt="excel")
    with pytest.raises(ValueError):
        M.layered_publish(spark, odd, target, fmt="json")
    assert not os.path.exists(target)


def test_silver_job_publishes_panel(spark, odd, scratch):
    folder, store = f"{scratch}/silver", f"{scratch}/store"
    stored = L.silver_job(spark, odd, folder, store)
    assert stored.columns == list(S.PANEL_COLUMNS)
    assert_same_rows(stored, Q.SILVER_PANEL_SQL, odd)
    assert_same_rows(spark.read.parquet(f"{store}/silver/silver_data.parquet"), Q.SILVER_PANEL_SQL, odd)


def test_gold_split_counts_and_csv_round_trip(spark, odd, scratch):
    counts = L.gold_job(spark, odd, scratch)
    assert_same_rows(counts, Q.GOLD_SPLIT_COUNTS_SQL, odd)
    schema = spark.read.parquet(f"{scratch}/silver/silver_data.parquet").schema
    complete = sinks.read_written(spark, f"{scratch}/gold/{L.GOLD_COMPLETE}.csv", "csv", schema)
    incomplete = sinks.read_written(spark, f"{scratch}/gold/{L.GOLD_INCOMPLETE}.csv", "csv", schema)
    assert_same_rows(complete, Q.GOLD_BALANCED_COMPLETE_CASES_SQL, odd)
    assert_same_rows(incomplete, Q.GOLD_INCOMPLETE_CASES_SQL, odd)
    header = open(next(p for p in sorted(
        os.path.join(f"{scratch}/gold/{L.GOLD_COMPLETE}.csv", f)
        for f in os.listdir(f"{scratch}/gold/{L.GOLD_COMPLETE}.csv") if f.endswith(".csv")
    )), encoding="utf-8").readline().strip()
    assert header == ",".join(S.PANEL_COLUMNS)


def _year_folders(folder):
    return sorted(int(d.split("=", 1)[1]) for d in os.listdir(folder) if d.startswith("ano="))


def test_window_gold_split_is_partitioned_by_year(spark, odd, scratch):
    counts = L.gold_window_job(spark, odd, out_root=scratch)
    assert counts.columns == ["ano", "complete_rows", "complete_entities", "incomplete_rows", "incomplete_entities"]
    assert_same_rows(counts, Q.COMMON_YEARS_GOLD_SPLIT_COUNTS_SQL, odd)
    panel_schema = spark.createDataFrame([], S.PANEL_DDL).schema
    for name, sql in ((L.GOLD_COMPLETE, Q.COMMON_YEARS_BALANCED_COMPLETE_CASES_SQL),
                      (L.GOLD_INCOMPLETE, Q.COMMON_YEARS_INCOMPLETE_CASES_SQL)):
        folder = f"{scratch}/gold/{name}.csv"
        assert_same_rows(sinks.read_written(spark, folder, "csv", panel_schema).select(*S.PANEL_COLUMNS), sql, odd)
        held = sorted({r[0] for r in duckdb_rows(f"SELECT DISTINCT ano FROM ({sql})", odd)[1]})
        assert _year_folders(folder) == held
    window = L.common_years(S.Sources(spark, odd))
    assert len(window) >= 2
    assert _year_folders(f"{scratch}/silver/silver_data.parquet") == list(window)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_layered_publish_round_trip(spark, odd, scratch, fmt):
    back = M.layered_publish(spark, odd, scratch, fmt=fmt)
    src = spark.read.parquet(f"{odd}/despesas_funcao.parquet")
    assert back.schema == src.schema
    assert normalise(back.collect()) == normalise(src.collect())
    again = M.layered_publish(spark, odd, scratch, fmt=fmt)
    assert again.count() == src.count()
    assert os.path.isdir(f"{scratch}/bronze/despesas_funcao.{fmt}")


def test_csv_keeps_awkward_text(spark, scratch):
    # Made-up labels with blanks, quotes, commas, line breaks and accents.
    rows = [(" Educação ", 'say "hi", ok'), ("", None), ("line\nbreak", "NFD Educação")]
    df = spark.createDataFrame(rows, "a string, b string")
    path = sinks.write_table(df, f"{scratch}/t.csv", "csv")
    back = sinks.read_written(spark, path, "csv", df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_partitioned_silver_prunes_years(spark, odd, scratch):
    path = f"{scratch}/silver_by_year"
    counts = {r.ano: r.row_count for r in M.silver_partitioned_by_year(spark, odd, path).collect()}
    panel = run.silver_panel_rows(spark, odd)
    assert counts == {r.ano: r["count"] for r in panel.groupBy("ano").count().collect()}
    one_year = M.read_partitioned_silver(spark, path).filter(F.col("ano") == 2019)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "= 2019" in plan
    assert one_year.count() == counts[2019]


def test_year_refresh_restores_silver(spark, odd, scratch):
    path = f"{scratch}/silver_refresh"
    once = M.silver_year_refresh(spark, odd, None, (2019,))
    assert_same_rows(once, Q.SILVER_PANEL_SQL, odd)
    src = S.Sources(spark, odd)
    M.write_partitioned_silver(spark, src, path)
    before_2017 = normalise(M.read_partitioned_silver(spark, path).filter("ano = 2017").collect())
    M.refresh_years(spark, src, path, [2019])
    twice = M.refresh_years(spark, src, path, [2019])
    assert_same_rows(twice, Q.SILVER_PANEL_SQL, odd)
    assert normalise(twice.filter("ano = 2017").collect()) == before_2017


def test_year_refresh_empties_a_year_without_new_rows(spark, odd, scratch):
    path = f"{scratch}/silver_gap"
    src = S.Sources(spark, odd)
    M.write_partitioned_silver(spark, src, path)
    gone = src.replace(populacao=src["populacao"].filter("ano <> 2019"))
    after = M.refresh_years(spark, gone, path, [2019])
    assert after.filter("ano = 2019").count() == 0
    assert after.filter("ano = 2017").count() > 0
