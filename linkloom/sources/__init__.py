"""Readers and sinks: text files, Parquet tables, versioned tables and reports."""
