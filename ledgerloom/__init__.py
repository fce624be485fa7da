"""ledgerloom: a Spark-native retail-banking warehouse.

Raw branch, customer, account, card, loan, transaction and device-event
tables go in; staged views, dimensions, facts, analytic reports, data-quality
checks, graph and streaming jobs come out, all as DataFrame functions that
Catalyst plans and Spark executes.

Layout:

* ``ledgerloom.sources``   - declared raw schemas, readers and writers.
* ``ledgerloom.functions`` - column expressions shared by the models
  (rounding, title case, calendar ages, classification bands).
* ``ledgerloom.operators`` - reusable DataFrame operators: deduplication,
  skew-aware joins, quality checks, graph iterations, sketches.
* ``ledgerloom.plans``     - the warehouse models: staging, dimensions,
  facts, reports, analyst queries, loads and the full build.
* ``ledgerloom.streaming`` - Structured Streaming versions of the ingest,
  alerting and windowed jobs.
* ``ledgerloom.jobs``      - one entry point per job, taking
  ``(spark, location)`` where ``location`` holds the raw Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
