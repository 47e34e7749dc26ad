"""Readers and writers: Parquet sheet stores, CSV, JSON Lines and XLSX workbooks."""
