"""Readers of the raw exports and sinks of the modeling table."""

from revrisk.sources.sinks import load_saved_table, save_table
from revrisk.sources.tables import MissingColumnError, load_table, load_tables

__all__ = ["MissingColumnError", "load_saved_table", "load_table", "load_tables", "save_table"]
