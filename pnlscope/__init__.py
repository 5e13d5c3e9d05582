"""Scenario profit-and-loss analytics on Spark.

The package ingests per-deal, per-scenario P&L records from input files or a
message topic, keeps a deduplicated Parquet fact store, totals it per
portfolio and scenario, recomputes the totals under what-if overrides and
answers stored drill-down requests.  Every operator is a DataFrame function
built from Spark SQL expressions, so batch and streaming jobs share them and
Catalyst plans the work.

Layout:
    schema       column names, keys and tags shared by every module
    session      session settings and the shared work folder
    functions    column expressions (parsing, text and date checks)
    sources      readers for tables, input lines, topics and request queues
    operators    DataFrame -> DataFrame building blocks
    plans        end-to-end batch jobs and the named query catalog
    streaming    Structured Streaming ingest and running totals
"""

__version__ = "0.1.0"
