"""Sources and sinks: raw table readers, bronze landing, CSV, JDBC, synthetic rows."""

from kedai.sources.tables import RawTables, read_raw, read_raw_tables

__all__ = ["RawTables", "read_raw", "read_raw_tables"]
