"""Raw table schemas, readers and writers."""

from .raw import RawTables, SchemaMismatchError, check_schema, read_raw, table_path
from .schemas import CORE_TABLES, RAW_SCHEMAS

__all__ = [
    "CORE_TABLES", "RAW_SCHEMAS", "RawTables", "SchemaMismatchError", "check_schema",
    "read_raw", "table_path",
]
