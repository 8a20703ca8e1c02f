"""Readers for revision logs, dump files, external rankings, saved reports and Parquet tables."""
