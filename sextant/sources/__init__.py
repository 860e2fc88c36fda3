"""Readers and writers: Parquet tables, delimited text, catalog tables, Avro."""

from sextant.sources.catalog import (
    create_database,
    external_table,
    overwrite_table,
    read_avro,
    write_avro,
)
from sextant.sources.tables import read_table, table_path

__all__ = [
    "create_database",
    "external_table",
    "overwrite_table",
    "read_avro",
    "read_table",
    "table_path",
    "write_avro",
]
