"""docflow: versioned document ingestion as Spark DataFrame jobs.

The library plans date-partitioned searches, parses crawled result and detail
pages into typed tables, lands each distinct content version of a document
exactly once with stable object paths and hashes, transforms landed documents
into a processed zone that can be rerun without change, and reports run,
reconciliation and failure summaries.

Modules:

* ``docflow.functions``  Column expressions (dates, names, hashes, types, URLs).
* ``docflow.sources``    typed readers for the tables and the append-only store.
* ``docflow.operators``  reusable operators Spark lacks as one call: HTML fact
  extraction over Arrow batches, a skew-salted join, running scans and row
  numbers over range partitions, a year-keyed date-range join.
* ``docflow.plans``      the batch jobs, as functions of DataFrames.
* ``docflow.streaming``  the same jobs as Structured Streaming queries.
* ``docflow.jobs``       one runnable entry per job over a folder of tables.
"""

__version__ = "0.1.0"
