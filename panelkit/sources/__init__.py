"""Sources and sinks: table scans, SQL over source tables, stored JSON documents, layered writes."""

from panelkit.sources.sinks import (
    FORMATS,
    check_format,
    layer_path,
    publish,
    read_written,
    write_layer,
    write_table,
)
from panelkit.sources.sql import sql_source
from panelkit.sources.storage import run_folder, shared_folder
from panelkit.sources.tables import read_source, read_sources, table_path

__all__ = [
    "FORMATS",
    "check_format",
    "layer_path",
    "publish",
    "read_source",
    "read_sources",
    "read_written",
    "run_folder",
    "shared_folder",
    "sql_source",
    "table_path",
    "write_layer",
    "write_table",
]
