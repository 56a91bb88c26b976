"""Readers and writers: Parquet tables, workbooks and archives, CSV exports, JDBC."""
