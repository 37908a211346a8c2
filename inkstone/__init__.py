"""inkstone: a content warehouse for a news publisher, built on PySpark.

The package turns a publisher's raw tables (articles, their change log,
authors, readers, the landing log of reads, hard deletes and saved feed
pages) into a layered star schema and daily readership marts:

* ``functions``  - Column expressions for the warehouse's scalar rules.
* ``sources``    - declared schemas, table readers, extracts and feed parsing.
* ``operators``  - DataFrame-to-DataFrame building blocks (merges, keys,
  dimensions, facts, marts, quality checks, deletes, reports).
* ``plans``      - the jobs a data team schedules (backfill, hourly
  increment, delete sync, feed ingestion) and one function per report,
  each taking ``(spark, source_dir)``.
* ``streaming``  - Structured Streaming versions of the loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
