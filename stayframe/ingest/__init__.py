"""Jobs that ingest files and raw records into typed tables."""
