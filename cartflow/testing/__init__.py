"""Helpers for checking jobs against SQL statements run by DuckDB."""
