"""Streaming jobs on small made-up batches: late rows, restarts and replays."""

import datetime as dt
from collections import Counter

from panelkit.streaming import jobs

ENROLMENT_DDL = (
    "id_municipio STRING, sigla_uf STRING, ano BIGINT, rede STRING, etapa_ensino STRING, "
    "quantidade_matricula BIGINT, atualizado_em TIMESTAMP"
)
STAGE = "Ensino Fundamental - Anos Iniciais - 1º Ano"


def _t(year):
    return dt.datetime(year, 3, 1)


def _land(spark, rows, folder):
    spark.createDataFrame(rows, ENROLMENT_DDL).coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_survive_restart_and_count_late_rows(spark, scratch):
    landing, totals, ckpt = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ckpt"
    first = [
        ("0100001", "AA", 2017, "Municipal", STAGE, 100, _t(2018)),
        ("0100001", "AA", 2017, "Municipal", STAGE, -30, _t(2018)),
        ("0100001", "AA", 2017, "municipal", STAGE, 500, _t(2018)),  # other case: outside the slice
        ("0100002", "AA", 2017, "Municipal", " " + STAGE, 7, _t(2018)),  # leading blank: outside the slice
        ("0100003", "AA", 2019, "Municipal", STAGE, -5, _t(2020)),
        ("0100003", "AA", 2019, "Municipal", STAGE, None, _t(2020)),
    ]
    _land(spark, first, landing)
    jobs.start_enrolment_totals(spark, landing, totals, ckpt, ENROLMENT_DDL).awaitTermination()
    got = {tuple(r[:3]): r[3] for r in jobs.read_totals(spark, totals).collect()}
    assert got == {("0100001", "AA", 2017): 100, ("0100003", "AA", 2019): None}

    late = [
        ("0100001", "AA", 2017, "Municipal", STAGE, 20, _t(2024)),  # years late, still counted
        ("0100003", "AA", 2019, "Municipal", STAGE, 0, _t(2024)),
        ("0100001", "BB", 2017, "Municipal", STAGE, 1, _t(2024)),  # same id under another state
    ]
    _land(spark, late, landing)
    jobs.start_enrolment_totals(spark, landing, totals, ckpt, ENROLMENT_DDL).awaitTermination()
    jobs.start_enrolment_totals(spark, landing, totals, ckpt, ENROLMENT_DDL).awaitTermination()
    got = {tuple(r[:3]): r[3] for r in jobs.read_totals(spark, totals).collect()}
    assert got == {("0100001", "AA", 2017): 120, ("0100003", "AA", 2019): 0, ("0100001", "BB", 2017): 1}


def test_append_ingest_holds_every_row_once(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ckpt"
    rows = [("0100001", "AA", 2017, "Municipal", STAGE, n, _t(2018)) for n in (1, 1, 2, None)]
    _land(spark, rows[:2], landing)
    jobs.start_append(spark, jobs.file_stream(spark, landing, ENROLMENT_DDL, 1), table, ckpt).awaitTermination()
    _land(spark, rows[2:], landing)
    for _ in range(2):
        jobs.start_append(spark, jobs.file_stream(spark, landing, ENROLMENT_DDL, 1), table, ckpt).awaitTermination()
    got = Counter(tuple(r) for r in jobs.read_table(spark, table).collect())
    assert got == Counter(rows)
