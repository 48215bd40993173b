"""Readers for the orchestrator's metadata snapshots."""

from runlens.sources.database import Database, read_table
from runlens.sources.snapshots import (
    SOURCE_TABLES,
    read_snapshot,
    source_path,
    table,
)

__all__ = ["SOURCE_TABLES", "Database", "read_snapshot", "read_table", "source_path", "table"]
