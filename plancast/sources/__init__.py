"""Table readers and writers: declared-schema scans, staged tables and report export."""

from plancast.sources.tables import RAW_SCHEMAS, read_table

__all__ = ["RAW_SCHEMAS", "read_table"]
