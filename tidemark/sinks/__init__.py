"""Tables on shared storage: month-partitioned Parquet with create, merge, replace and history."""

from tidemark.sinks.tables import ParquetTable, SchemaChangeError

__all__ = ["ParquetTable", "SchemaChangeError"]
