"""Reading the retail tables and writing the consolidated outputs."""

from spokewise.sources.tables import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_SHARDS,
    LayoutError,
    RetailTables,
    conform,
    load_tables,
)

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "DEFAULT_SHARDS",
    "LayoutError",
    "RetailTables",
    "conform",
    "load_tables",
]
