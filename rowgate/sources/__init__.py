"""Readers: Parquet tables, headered CSV files, reject logs and JDBC tables."""
