"""Readers and writers for Parquet tables, CSV ledgers and reports, and updatable persistent tables."""
