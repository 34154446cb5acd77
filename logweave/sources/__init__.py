"""Readers and writers: Parquet tables, landed text files and event streams."""

from logweave.sources.tables import (
    read_table,
    read_event_log,
    read_log_lines,
    read_event_stream,
)
from logweave.sources.sinks import append_event_log, limit_output_files, write_event_log

__all__ = [
    "read_table",
    "read_event_log",
    "read_event_stream",
    "append_event_log",
    "limit_output_files",
    "write_event_log",
]
