"""The silver panel kept current while rows of all its dated sources arrive as streams.

One query reads the six sources together.  Rows are dealt into buckets by
municipality and year, so all rows that can meet in the panel share a bucket.
Each micro-batch adds its rows to the stored source rows of the buckets it
touches, rebuilds the panel of just these buckets with the batch plan, and then
moves a pointer that tells readers which version of each bucket is current.

Nothing depends on the order of arrival, and no row is too late: a bucket is always
rebuilt from all of its rows.  Stored enrolment is one sum and stored scores are one
maximum for each key, so a municipality with very many rows stays small.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.plans.maintenance import read_or_empty
from panelkit.plans.quality import EXPECTED_COLUMNS
from panelkit.sources.pointer import move_pointer, read_pointer
from panelkit.streaming.jobs import _start, file_stream

SLICES = {
    S.POPULATION: E.population_rows,
    S.GDP: E.gdp_rows,
    S.SPENDING: E.spending_rows,
    S.ENROLMENT: E.enrolment_rows,
    S.SCORES: E.score_rows,
    S.DROPOUT: E.dropout_rows,
}
COLUMNS = {name: dict(columns) for name, columns in EXPECTED_COLUMNS if name in SLICES}
TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}
#: Columns of the stored source rows: every column that the panel reads from any of them.
ROWS = T.StructType([T.StructField("source", T.StringType())] + [
    T.StructField(column, TYPES[kind]) for column, kind in reduce(lambda a, b: a | b, COLUMNS.values()).items()
])
BUCKETS = 64
#: Versions of a bucket that are kept.  A reader's rows stay readable until their bucket was rebuilt this many times.
VERSIONS = 4
POINTER = "batch long, bucket int, version int"


def source_rows(tables: Mapping[str, DataFrame], years) -> DataFrame:
    """The rows of the given dated sources that can reach the panel, in one table with a ``source`` column."""
    parts = []
    for name, rows_of in SLICES.items():
        if name not in tables:
            continue
        rows = rows_of({name: tables[name]}, years)
        if name != S.POPULATION:
            rows = rows.where(F.col("id_municipio").isNotNull())  # matches no row of the spine
        parts.append(rows.select(F.lit(name).alias("source"), *COLUMNS[name]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def split_sources(rows: DataFrame) -> dict[str, DataFrame]:
    return {name: rows.where(F.col("source") == name).select(*COLUMNS[name]) for name in SLICES}


def condense(rows: DataFrame) -> DataFrame:
    """The same panel from fewer rows: enrolment summed and the best score taken for each key, all others as they are."""
    tables = split_sources(rows)
    enrolment = E.clean_enrolment(tables, None).select(
        "*", F.lit(S.ENROLMENT_NETWORK).alias("rede"), F.lit(S.PRIMARY_STAGE_PREFIX).alias("etapa_ensino")
    )
    keys = ["id_municipio", "sigla_uf", "ano", "rede", "ensino", "anos_escolares"]
    scores = tables[S.SCORES].groupBy(*keys).agg(F.max(E.valid_score("ideb")).alias("ideb"))
    condensed = {S.ENROLMENT: enrolment, S.SCORES: scores}
    others = rows.where(F.col("source").isin([name for name in SLICES if name not in condensed]))
    return others.unionByName(source_rows(condensed, None), allowMissingColumns=True)


def bucket_of(rows: DataFrame, buckets: int) -> Column:
    """Bucket of a source or panel row: by municipality and year, and by all it has where the id is missing."""
    missing = F.col("id_municipio").isNull()
    spread = [F.when(missing, F.col("sigla_uf")), F.when(missing, E.valid_population(rows))]
    return F.pmod(F.xxhash64("id_municipio", "ano", *spread), F.lit(buckets)).cast("int").alias("bucket")


class StoredPanel:
    """The panel, the source rows behind it and the pointer to their current versions, all below one folder."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, years=S.STUDY_YEARS):
        self.spark, self.path, self.buckets, self.years = spark, path.rstrip("/"), buckets, years

    def current(self) -> tuple[int, dict[int, int]]:
        """The last batch that reached the panel (-1: none), and the current version of every bucket."""
        rows = read_pointer(self.spark, f"{self.path}/current", POINTER)
        return (rows[0].batch if rows else -1), {r.bucket: r.version for r in rows}

    def _read(self, table: str, schema: T.StructType, versions: dict[int, int]) -> DataFrame:
        placed = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType()), T.StructField("version", T.IntegerType())])
        wanted = [bucket * VERSIONS + version for bucket, version in versions.items()]
        stored = read_or_empty(self.spark, f"{self.path}/{table}", placed)
        return stored.where((F.col("bucket") * VERSIONS + F.col("version")).isin(wanted)).select(*schema.names)

    def _write(self, rows: DataFrame, table: str, versions: dict[int, int]) -> None:
        version = F.element_at(F.create_map(*[F.lit(x) for pair in versions.items() for x in pair]), F.col("bucket"))
        placed = rows.select("*", bucket_of(rows, self.buckets)).repartition("bucket").withColumn("version", version)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "version").parquet(
            f"{self.path}/{table}"
        )

    def read(self) -> DataFrame:
        """The panel as of the last completed batch."""
        return self._read("panel", T.StructType.fromDDL(S.PANEL_DDL), self.current()[1])

    def add(self, batch: DataFrame, number: int, directory: DataFrame) -> None:
        """Bring the panel up to date with one batch of source rows.

        A batch that is replayed after a stop either finds itself done, or
        replaces what its first attempt left in versions that no reader sees.
        """
        last, versions = self.current()
        if number <= last:
            return
        touched = [r[0] for r in batch.select(bucket_of(batch, self.buckets)).distinct().collect()]  # at most all buckets
        if not touched:
            return
        before = self._read("rows", ROWS, {b: versions[b] for b in touched if b in versions})
        after = {b: (versions.get(b, -1) + 1) % VERSIONS for b in touched}
        self._write(condense(before.unionByName(batch)), "rows", after)
        tables = split_sources(self._read("rows", ROWS, after))
        self._write(E.silver_panel({**tables, S.DIRECTORY: directory}, self.years), "panel", after)
        move_pointer(self.spark, f"{self.path}/current", [(number, *x) for x in (versions | after).items()], POINTER)


def start_panel(
    panel: StoredPanel,
    landing: str,
    directory: DataFrame,
    checkpoint: str,
    schemas: Mapping[str, T.StructType | str],
    trigger: str = "available_now",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``panel`` current with the Parquet files that land below ``{landing}/{source}``, a folder for each source.

    ``schemas`` gives the columns of each source.  The stored panel and the checkpoint
    belong together: with a new checkpoint, start a new panel.

    Each use of a micro-batch would scan its files anew.  Its sliced rows are therefore
    kept on the executors' disks, not in their memory, until the panel has them.
    """

    def add(batch: DataFrame, number: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            panel.add(batch, number, directory)
        finally:
            batch.unpersist()

    streams = {name: file_stream(panel.spark, f"{landing.rstrip('/')}/{name}", schemas[name], files_per_batch) for name in SLICES}
    return _start(source_rows(streams, panel.years).writeStream.foreachBatch(add), trigger, checkpoint)
