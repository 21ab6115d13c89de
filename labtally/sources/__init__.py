"""Raw lab tables: declared schemas, readers and storage of derived tables."""

from labtally.sources.lab_tables import LabTables, SchemaMismatch, read_table
from labtally.sources.schemas import LAB_SCHEMAS, RAW_TABLES

__all__ = ["LabTables", "SchemaMismatch", "read_table", "LAB_SCHEMAS", "RAW_TABLES"]
