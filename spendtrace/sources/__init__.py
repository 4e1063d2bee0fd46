"""Readers for raw tables and writers for intermediate and published tables."""

from spendtrace.sources.reader import SourceError, Sources, read_table

__all__ = ["SourceError", "Sources", "read_table"]
