"""Readers and writers: delimited text, JSON, Parquet, layer tables, API payloads, JDBC."""
