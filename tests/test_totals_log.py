"""The merged log of enrolment totals: replays, stops at awkward moments and readers during merges."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from panelkit.plans import education_sql as Q
from panelkit.streaming import totals_log as L
from tests.helpers import assert_same_rows

DDL = "id_municipio STRING, sigla_uf STRING, ano BIGINT, rede STRING, etapa_ensino STRING, quantidade_matricula BIGINT"


def _rows(spark, *counts, name="0100001"):
    return spark.createDataFrame([(name, "AA", 2017, "Municipal", "Ensino Fundamental - 1", n) for n in counts], DDL)


def _totals(log):
    return {r["id_municipio"]: r[L.TOTAL] for r in log.read().collect()}


def test_totals_over_many_batches_stay_few_segments(spark, scratch):
    log = L.TotalsLog(spark, scratch, merge_every=3)
    assert _totals(log) == {}
    for batch in range(14):  # more batches than places
        log.add(_rows(spark, batch, -5, None), batch)
        log.add(_rows(spark, 1000), batch)  # the same batch sent again
        assert len(log.segments()) <= 3
        assert _totals(log) == {"0100001": sum(range(batch + 1))}
    log.add(_rows(spark, None, -1, name="0100002"), 14)
    assert _totals(log) == {"0100001": 91, "0100002": None}
    assert len(os.listdir(f"{scratch}/segments")) <= log.places


def test_reader_that_began_before_a_merge_sees_each_row_once(spark, scratch):
    log = L.TotalsLog(spark, scratch, merge_every=4)
    for batch in range(3):
        log.add(_rows(spark, 10), batch)
    before = log.read()
    log.merge()
    log.add(_rows(spark, 5), 3)
    assert [r[L.TOTAL] for r in before.collect()] == [30]
    assert _totals(log) == {"0100001": 35}


@pytest.mark.parametrize("step", ["before the segment", "after the segment", "after the pointer"])
def test_stop_in_mid_merge(spark, data_dir, scratch, monkeypatch, step):
    root = os.path.join(data_dir, "odd")
    source = spark.read.parquet(f"{root}/matriculas_etapa.parquet")
    source.repartition(7).write.parquet(f"{scratch}/landing")
    log = L.TotalsLog(spark, f"{scratch}/log", merge_every=2)
    real, merges = L.TotalsLog._write, []

    def stopped(self, totals, kept, number, last_batch):
        merging = not kept and number > 0
        merges.append(merging)
        if merging and merges.count(True) == 2:
            if step == "after the segment":
                totals.write.mode("overwrite").parquet(self._place(number))
            if step == "after the pointer":
                real(self, totals, kept, number, last_batch)
            raise RuntimeError("stopped")
        real(self, totals, kept, number, last_batch)

    monkeypatch.setattr(L.TotalsLog, "_write", stopped)
    with pytest.raises(StreamingQueryException):
        L.start_totals_log(log, f"{scratch}/landing", f"{scratch}/checkpoint", source.schema).awaitTermination()
    monkeypatch.setattr(L.TotalsLog, "_write", real)
    L.start_totals_log(log, f"{scratch}/landing", f"{scratch}/checkpoint", source.schema).awaitTermination()
    assert assert_same_rows(log.read(), Q.CLEAN_ENROLMENT_ALL_YEARS_SQL, root) > 0
