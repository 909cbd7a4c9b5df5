"""quayside: Spark jobs that turn untidy clinic exports and weather feeds into checked,
partitioned tables.

The package is organised by what the code touches:

* ``functions`` - column expressions (null tokens, day-first times, decimal commas, charsets,
  header names);
* ``sources`` - readers (CSV dialects, landed file bytes, optional inputs, the partitioned lake,
  the weather feed);
* ``operators`` - DataFrame-to-DataFrame building blocks and sinks (upserts, histories, checks,
  sketches, writers, publishing);
* ``plans`` - the named jobs, each a function of ``(spark, tables_dir)`` that reads the export
  tables stored as Parquet under ``tables_dir`` and returns a DataFrame;
* ``streaming`` - incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
