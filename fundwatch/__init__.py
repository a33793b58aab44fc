"""fundwatch: fund-quote monitoring and client-position reporting on Spark.

Layers:

- ``sources``   declared schemas, validated readers (Parquet, JDBC) and ingest jobs
- ``functions`` Column expressions: change labels, currency text, date rules, cleaning
- ``operators`` pure DataFrame -> DataFrame building blocks (quotes, registry,
  returns, positions, identities, approximate statistics, models, upserts)
- ``plans``     jobs of ``(spark, root)`` that read the tables under ``root`` and
  run an operator with its default parameters; reports and bundles
- ``sinks``     table, bundle, history and message writers
- ``streaming`` incremental forms of the daily jobs on Structured Streaming
"""

__version__ = "0.1.0"
