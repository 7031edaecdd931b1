"""Batch ingest and incremental loading of retail baskets on Spark.

Readers for landed CSV and JSON-lines files, cleaning into typed tables,
keyed Parquet tables with insert-only merges and a commit log, retention,
reports over the loaded data and the landing area, and a streaming ingest.
"""
