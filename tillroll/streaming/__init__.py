"""The basket ingest as a Structured Streaming job."""
