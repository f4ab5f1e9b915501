"""Structured Streaming jobs: message ingest, running counts, incremental
staging and marts, and the continuous poller."""
