"""Readers and writers: landed Parquet tables, CSV exports, JDBC and table publishing."""
