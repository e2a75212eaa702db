"""Sources and sinks: declared schemas, readers for each source format, writers."""

from starmart.sources.readers import (
    SourceLayout,
    Sources,
    load_sources,
    load_table,
    read_jdbc_query,
    read_jdbc_table,
    read_json_lines,
    read_multiline_csv,
    read_parquet_table,
    read_stream_table,
)
from starmart.sources.schemas import SCHEMAS
from starmart.sources.sinks import (
    append_table,
    export_csv,
    overwrite_table,
    read_warehouse_table,
)
from starmart.sources.stores import FolderTarget, JdbcTarget

__all__ = [
    "SourceLayout", "Sources", "load_sources", "load_table", "read_jdbc_query", "read_jdbc_table",
    "read_json_lines", "read_multiline_csv", "read_parquet_table", "read_stream_table",
    "SCHEMAS", "FolderTarget", "JdbcTarget", "append_table", "export_csv", "overwrite_table", "read_warehouse_table",
]
