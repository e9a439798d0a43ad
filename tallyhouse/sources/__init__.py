"""Readers, loads and sinks: CSV and Parquet files, external tables, strict and quarantining loads."""
