"""The streamed panel equals the batch panel for any order of arrival and after stops at awkward moments."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from panelkit.plans import education_sql as Q
from panelkit.plans import study as S
from panelkit.streaming import panel as P
from tests.helpers import assert_same_rows

FACTS_FIRST = [[S.ENROLMENT, S.SCORES], [S.DROPOUT, S.GDP, S.SPENDING], [S.POPULATION]]
SPINE_FIRST = [[S.POPULATION, S.SCORES], [S.SPENDING], [S.GDP, S.ENROLMENT, S.DROPOUT]]


class Feed:
    """Lands the sources of a folder file by file and runs the stream on what has landed."""

    def __init__(self, spark, root, scratch):
        self.spark, self.base = spark, scratch
        self.sources = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in P.SLICES}
        self.directory = spark.read.parquet(f"{root}/{S.DIRECTORY}.parquet")
        self.schemas = {name: df.schema for name, df in self.sources.items()}
        self.panel = P.StoredPanel(spark, f"{scratch}/silver", buckets=5)
        for name, df in self.sources.items():
            df.limit(0).write.parquet(f"{scratch}/landing/{name}")

    def land(self, name, parts=2):
        self.sources[name].repartition(parts).write.mode("append").parquet(f"{self.base}/landing/{name}")

    def run(self, files=1):
        query = P.start_panel(self.panel, f"{self.base}/landing", self.directory, f"{self.base}/checkpoint", self.schemas,
                              files_per_batch=files)
        query.awaitTermination()
        return query


@pytest.mark.parametrize("order", [FACTS_FIRST, SPINE_FIRST])
def test_order_of_arrival_does_not_matter(spark, data_dir, scratch, order):
    odd = os.path.join(data_dir, "odd")
    feed = Feed(spark, odd, scratch)
    for names in order:
        for name in names:
            feed.land(name)
        feed.run()
    assert assert_same_rows(feed.panel.read(), Q.SILVER_PANEL_SQL, odd) > 0


def test_landed_rows_are_read_once(spark, data_dir, scratch):
    feed = Feed(spark, os.path.join(data_dir, "odd"), scratch)
    for name in P.SLICES:
        feed.land(name)
    read = sum(progress["numInputRows"] for progress in feed.run(files=None).recentProgress)
    assert 0 < read <= sum(df.count() for df in feed.sources.values())


@pytest.mark.parametrize("step", ["move_pointer", "split_sources"])
def test_stop_in_mid_batch_loses_and_repeats_nothing(spark, data_dir, scratch, monkeypatch, step):
    odd = os.path.join(data_dir, "odd")
    feed = Feed(spark, odd, scratch)
    feed.land(S.POPULATION)
    feed.run(files=None)
    before = feed.panel.read().count()
    for name in P.SLICES:
        if name != S.POPULATION:
            feed.land(name)
    real, calls = getattr(P, step), []

    def failing(*args):
        calls.append(step)
        if len(calls) > (step == "split_sources"):  # after the batch's source rows were written
            raise RuntimeError("stopped")
        return real(*args)

    with monkeypatch.context() as patched:
        patched.setattr(P, step, failing)
        with pytest.raises(StreamingQueryException):
            feed.run(files=None)
    assert feed.panel.read().count() == before
    feed.run(files=None)
    assert_same_rows(feed.panel.read(), Q.SILVER_PANEL_SQL, odd)


def test_finished_batch_is_not_applied_again(spark, scratch):
    panel = P.StoredPanel(spark, scratch, buckets=3)
    names = spark.createDataFrame([("1", "Vila")], "id_municipio string, nome string")
    row = ("populacao", "1", "AA", 2017, 5, *[None] * (len(P.ROWS) - 5))
    batch = spark.createDataFrame([row], P.ROWS)
    assert panel.read().count() == 0
    for number in (0, 0, 1, 1):
        panel.add(batch, number, names)
    assert [(r.nome, r.populacao) for r in panel.read().collect()] == [("Vila", 5)] * 2
    panel.add(batch.limit(0), 2, names)
    assert panel.current()[0] == 1


def test_repeats_and_rows_without_id_outlast_later_batches(spark, scratch):
    panel = P.StoredPanel(spark, scratch, buckets=1)
    names = spark.createDataFrame([("1", "Vila")], "id_municipio string, nome string")

    def rows(source, id_municipio, times=1, **values):
        row = {"source": source, "id_municipio": id_municipio, "sigla_uf": "AA", "ano": 2017, **values}
        return [tuple(row.get(column) for column in P.ROWS.names)] * times

    first = rows(S.POPULATION, "1", populacao=5) + rows(S.POPULATION, None, 2, populacao=7) + rows(S.GDP, "1", 2, pib=10)
    pupils = rows(S.ENROLMENT, "1", 2, rede=S.ENROLMENT_NETWORK, etapa_ensino=S.PRIMARY_STAGE_PREFIX, quantidade_matricula=3)
    for number, batch in enumerate([first, pupils, pupils]):
        panel.add(spark.createDataFrame(batch, P.ROWS), number, names)
    got = panel.read().select("id_municipio", "populacao", "pib", "quantidade_matricula").collect()
    assert sorted(map(tuple, got), key=str) == [("1", 5, 10, 12)] * 2 + [(None, 7, None, None)] * 2


def test_only_touched_buckets_are_rebuilt(spark, scratch):
    panel = P.StoredPanel(spark, scratch, buckets=8)
    names = spark.createDataFrame([], "id_municipio string, nome string")
    rest = [None] * (len(P.ROWS) - 5)
    panel.add(spark.createDataFrame([("populacao", str(k), "AA", 2019, k, *rest) for k in range(60)], P.ROWS), 0, names)
    files = set(panel.read().inputFiles())
    panel.add(spark.createDataFrame([("populacao", "7", "AA", 2019, 70, *rest)], P.ROWS), 1, names)
    assert len(set(panel.read().inputFiles()) - files) == 1
    assert panel.read().count() == 61
