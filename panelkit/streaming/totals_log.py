"""Enrolment totals as a log of sums that is merged while the stream that feeds it goes on.

Every batch adds one segment: the sums of its own rows.  After a fixed number of
segments they are added up into one, so readers never meet more than that many,
however long the stream runs.  A pointer names the segments that count.  It is moved
after a segment is complete, so a stop at any moment leaves the totals as they were
or as they should be.

Segments take turns in a fixed number of places.  A place is written again only
long after its segment stopped counting; a reader that was overtaken nevertheless
notices it before it starts, or fails for want of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.sources.pointer import move_pointer, read_pointer
from panelkit.streaming.jobs import TOTAL_KEYS, _start, enrolment_totals, file_stream

TOTAL = "quantidade_matricula"
TOTALS_DDL = f"id_municipio STRING, sigla_uf STRING, ano BIGINT, {TOTAL} BIGINT"
#: One row for each segment that counts: its running number and the last batch in it.
SEGMENTS_DDL = "segment BIGINT, last_batch BIGINT"


class TotalsLog:
    """A stored log of enrolment totals at ``path``, merged whenever it holds ``merge_every`` segments.

    One stream writes to a log; any number of readers may read it.  ``merge_every`` is
    at least 2 and stays the same for the life of the log.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 16):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark, self.path, self.merge_every = spark, path.rstrip("/"), merge_every
        self.places = 4 * merge_every

    def segments(self) -> list[tuple[int, int]]:
        """(number, last batch) of the segments that count, oldest first."""
        return sorted((r["segment"], r["last_batch"]) for r in read_pointer(self.spark, f"{self.path}/current", SEGMENTS_DDL))

    def _place(self, segment: int) -> str:
        return f"{self.path}/segments/place={segment % self.places}"

    def _rows(self, segments: list[tuple[int, int]]) -> DataFrame:
        schema = T.StructType.fromDDL(TOTALS_DDL)
        if not segments:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*[self._place(number) for number, _ in segments])
        return rows.groupBy(*TOTAL_KEYS).agg(F.sum(TOTAL).alias(TOTAL))

    def _write(self, totals: DataFrame, kept: list[tuple[int, int]], number: int, last_batch: int) -> None:
        totals.write.mode("overwrite").parquet(self._place(number))
        move_pointer(self.spark, f"{self.path}/current", [*kept, (number, last_batch)], SEGMENTS_DDL)

    def merge(self) -> None:
        """Add all segments up into one."""
        segments = self.segments()
        if len(segments) > 1:
            newest, last_batch = segments[-1]
            self._write(self._rows(segments), [], newest + 1, last_batch)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Count the enrolment rows of one batch; a batch that is sent again counts once."""
        if len(self.segments()) >= self.merge_every:
            self.merge()
        segments = self.segments()
        newest, last_batch = segments[-1] if segments else (-1, -1)
        if batch_id > last_batch:
            self._write(enrolment_totals(rows), segments, newest + 1, batch_id)

    def read(self) -> DataFrame:
        """Current totals, one row per municipality, state and year; every row that has arrived counts once."""
        while True:
            segments = self.segments()
            totals = self._rows(segments)  # lists the files of these segments
            now = self.segments()
            if not segments or now[-1][0] - segments[0][0] < self.places:
                return totals


def start_totals_log(
    log: TotalsLog,
    source: str,
    checkpoint: str,
    schema: T.StructType | str,
    trigger: str = "available_now",
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Add the enrolment rows that arrive under ``source`` to a log, from where the last run stopped.

    Only the log holds sums: the stream keeps no state, and no row is too late.
    """
    rows = E.enrolment_rows({S.ENROLMENT: file_stream(log.spark, source, schema, files_per_batch)}, years=None)
    return _start(rows.writeStream.foreachBatch(log.add), trigger, checkpoint)
