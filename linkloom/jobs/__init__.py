"""Batch jobs that read from paths, quarantine invalid input and write tables and reports."""
