"""Readers and writers for input tables, materialized results, date-partitioned tables and delimited files."""
