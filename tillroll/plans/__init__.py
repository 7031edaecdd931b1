"""Jobs over a folder of recorded landing tables: the ingest, loads, reports and models."""
