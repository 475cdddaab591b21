"""Sinks: whole-table writes to a folder or to a layer of a storage root.

Executors write their partitions straight to the destination; nothing passes
through the Spark driver.  A write replaces earlier output of the same name.
The format is checked before any plan runs, so an unknown format writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("parquet", "csv")

# CSV options that keep text byte for byte: no trimming, quotes doubled,
# NULL as an empty unquoted field and an empty text as "".
_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL and a quoted one ("") is an empty text:
    # the parser fills unquoted empty fields with the null marker, which no
    # written text equals.
    "nullValue": "\u0000",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {', '.join(FORMATS)}")
    return fmt


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df`` to ``path`` as one dataset, replacing earlier output."""
    check_format(fmt)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`; CSV needs the schema to restore types."""
    check_format(fmt)
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV back needs an explicit schema")
        return spark.read.options(**_CSV_READ).schema(schema).csv(path)
    return spark.read.parquet(path)


def layer_path(root: str, layer: str, name: str, fmt: str = "parquet") -> str:
    """``{root}/{layer}/{name}.{fmt}``, the layout of a layered store."""
    check_format(fmt)
    return f"{root.rstrip('/')}/{layer}/{name}.{fmt}"


def write_layer(df: DataFrame, root: str, name: str, layer: str = "bronze", fmt: str = "parquet") -> str:
    """Write ``df`` into a layer of a storage root as ``{layer}/{name}.{fmt}``."""
    path = layer_path(root, layer, name, fmt)
    return write_table(df, path, fmt)


def publish(
    tables: dict[str, DataFrame],
    folder: str | None = None,
    store_root: str | None = None,
    layer: str = "bronze",
    fmt: str = "parquet",
) -> dict[str, list[str]]:
    """Write each named table to a folder as ``{name}.{fmt}`` and/or to a store layer.

    With two destinations the second copy is written from the first one, so
    the source plan runs once per table and both copies hold the same rows.
    """
    check_format(fmt)
    spark = None
    written: dict[str, list[str]] = {}
    for name, df in tables.items():
        paths = []
        if folder is not None:
            paths.append(write_table(df, f"{folder.rstrip('/')}/{name}.{fmt}", fmt))
        if store_root is not None:
            source = df
            if paths:
                spark = spark or df.sparkSession
                source = read_written(spark, paths[0], fmt, schema=df.schema)
            paths.append(write_layer(source, store_root, name, layer, fmt))
        written[name] = paths
    return written
