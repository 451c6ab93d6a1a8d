"""The three pipeline jobs (publish, ingest, report) and their orchestration."""
