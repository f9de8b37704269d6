"""Readers, declared schemas and sinks."""

from millrace.sources.files import (
    from_rows,
    read_json_lines,
    read_lines,
    read_table,
    read_tsv,
    sql_over_views,
    table_path,
)
from millrace.sources.schemas import SCHEMAS
from millrace.sources.sinks import write_report, write_split

__all__ = [
    "SCHEMAS",
    "from_rows",
    "read_json_lines",
    "read_lines",
    "read_table",
    "read_tsv",
    "sql_over_views",
    "table_path",
    "write_report",
    "write_split",
]
