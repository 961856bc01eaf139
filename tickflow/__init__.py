"""tickflow: market-tick ingestion, typing, pair state and gauges on Apache Spark.

Every operator is a plain function over DataFrames built from Spark's own
expressions, so Catalyst can prune, push down and fuse it; batch jobs and
Structured Streaming jobs share the same operators.

Sub-packages:

* ``functions`` - column expressions: lenient number parsing, strict ISO
  instant parsing, tick JSON decoding and encoding, watchlist splitting.
* ``operators`` - DataFrame -> DataFrame transformations grouped by stage
  (ingest, normalize, typed topic, pair state, gauges, quality reports,
  tick table).
* ``sources`` - table, topic and JDBC readers and writers with explicit schemas.
* ``plans`` - ready-to-run jobs over a folder of tables, one per report or
  table operation, each taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.

``python -m tickflow JOB TABLES_DIR OUTPUT`` runs any job from the command line.
"""

__version__ = "0.1.0"
