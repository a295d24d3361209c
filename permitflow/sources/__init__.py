"""Readers and writers: Parquet scans, CSV ingest and export, table sinks."""
