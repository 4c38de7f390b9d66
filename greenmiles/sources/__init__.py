"""Typed reads of the stored tables and request tables, plus the sinks."""
