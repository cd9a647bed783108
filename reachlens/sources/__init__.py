"""Reading sources and writing stage tables and reports."""

from reachlens.sources.tables import Sources, read_table

__all__ = ["Sources", "read_table"]
