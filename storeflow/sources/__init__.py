"""Sources and sinks: typed reads of the store tables, CSV ingestion, JSON export."""

from storeflow.sources.tables import StoreTables, load_store_tables, read_table, table_path

__all__ = ["StoreTables", "load_store_tables", "read_table", "table_path"]
