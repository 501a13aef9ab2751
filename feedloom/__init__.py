"""feedloom: turn delimited phone-listing feeds into analysis-ready Spark tables.

The package finds feeds that have not been loaded yet, ingests them in batch
or as a stream so that repeats are safe, records every outcome in an audit
ledger, turns raw text rows into typed fact tables with gap-free surrogate
keys, builds a calendar dimension and checks declared keys.

Layout:
    functions/  Column expressions (casts, keys, calendar parts).
    sources/    Readers and writers: feed parsing, table access, stores.
    operators/  Reusable DataFrame operators (row ids, graph components).
    plans/      The jobs: one function per report or pipeline step.
    streaming/  Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
