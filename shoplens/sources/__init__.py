"""Readers for the shop's stored tables."""

from shoplens.sources.tables import (
    SCHEMAS,
    SchemaMismatch,
    ShopTables,
    check_schema,
    read_table,
    shop_tables,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "ShopTables",
    "check_schema",
    "read_table",
    "shop_tables",
    "table_path",
]
