"""Structured Streaming jobs: incremental feed ingest and ledger-driven tables."""
