"""Readers of the operational tables and writers of result tables."""

from recordflow.sources.sinks import split_by_fit, write_and_read, write_table
from recordflow.sources.tables import SCHEMAS, read_collection, read_table

__all__ = ["SCHEMAS", "read_collection", "read_table", "split_by_fit", "write_and_read",
           "write_table"]
