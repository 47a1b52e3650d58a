"""Readers and writers: raw text, the Parquet store, JDBC tables, the load journal."""
