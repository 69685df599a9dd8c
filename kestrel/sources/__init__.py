"""Typed readers and writers for the tables the jobs consume and produce."""

from kestrel.sources.readers import read_table, table_path
from kestrel.sources.schemas import SCHEMAS
from kestrel.sources.text_files import READERS as TEXT_READERS, ingest_text_tables, read_lines

__all__ = ["SCHEMAS", "TEXT_READERS", "ingest_text_tables", "read_lines", "read_table", "table_path"]
