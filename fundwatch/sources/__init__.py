"""Declared schemas, validated readers and ingest jobs."""

from fundwatch.sources.readers import SchemaMismatch, Tables, bind, read_jdbc, read_table
from fundwatch.sources.schemas import ALL_TABLES, BOOKS, TableSpec

__all__ = ["ALL_TABLES", "BOOKS", "SchemaMismatch", "TableSpec", "Tables", "bind",
           "read_jdbc", "read_table"]
