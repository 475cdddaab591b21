"""Streaming jobs over files that land in a folder.

Sources are file streams (Parquet files under a folder or glob), read with an
explicit schema.  Sinks are Parquet tables: the file sink for append-only
outputs (exactly once through its metadata log), and a batch-keyed change log
for running aggregates (each micro-batch overwrites its own folder, so a
replayed batch replaces rather than duplicates its rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.history import latest_per_key
from panelkit.plans import education as E
from panelkit.plans import study as S
from panelkit.plans.names import flatten_names

TOTAL_KEYS = ["id_municipio", "sigla_uf", "ano"]


def file_stream(spark: SparkSession, source: str, schema: T.StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source`` (a folder or glob), oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, trigger: str, checkpoint: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------- running enrolment totals


def enrolment_totals(rows: DataFrame) -> DataFrame:
    """Validated municipal primary-school enrolment per municipality, state and year (all years).

    Without a watermark no row is too late: state keeps one running sum per key.
    """
    sliced = E.enrolment_rows({S.ENROLMENT: rows}, years=None)
    valid = E.valid_enrolment(sliced)
    return sliced.groupBy(*TOTAL_KEYS).agg(F.sum(valid).alias("quantidade_matricula"))


def start_enrolment_totals(
    spark: SparkSession,
    source: str,
    totals_path: str,
    checkpoint: str,
    schema: T.StructType | str,
    trigger: str = "available_now",
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Keep running totals of streamed enrolment rows in a change log at ``totals_path``.

    Each micro-batch writes the keys it updated to ``batch={id}``; a restarted
    query replays an unfinished batch with the same id, which overwrites it.
    """
    totals = enrolment_totals(file_stream(spark, source, schema, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{totals_path.rstrip('/')}/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, trigger, checkpoint)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current totals: for every key the value written by the latest micro-batch."""
    log = spark.read.option("basePath", totals_path).parquet(f"{totals_path.rstrip('/')}/batch=*")
    latest = latest_per_key(log, TOTAL_KEYS, ["batch"], ["quantidade_matricula"])
    return latest.select(*TOTAL_KEYS, "quantidade_matricula")


# ---------------------------------------------------------------- append-only ingest


def start_append(
    spark: SparkSession,
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes each row land once."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return _start(writer, trigger, checkpoint)


def start_spending_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType | str,
    trigger: str = "available_now",
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Ingest spending rows unchanged into a bronze table, exactly once across restarts."""
    return start_append(spark, file_stream(spark, source, schema, files_per_batch), table_path, checkpoint, trigger)


def start_name_flattening(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType | str,
    trigger: str = "available_now",
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Flatten arriving web-service responses into (id, nome) rows appended to a name table."""
    names = flatten_names(file_stream(spark, source, schema, files_per_batch))
    return start_append(spark, names, table_path, checkpoint, trigger)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows committed by a streaming file sink (its metadata log hides partial writes)."""
    return spark.read.parquet(table_path)
