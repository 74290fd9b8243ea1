"""Readers and writers for the raw credit extracts and derived tables."""

from riskfold.sources.tables import (
    KEY_COLUMNS,
    RAW_TABLES,
    SCHEMAS,
    load_raw_tables,
    read_table,
    read_tables,
)

__all__ = ["KEY_COLUMNS", "RAW_TABLES", "SCHEMAS", "load_raw_tables", "read_table", "read_tables"]
