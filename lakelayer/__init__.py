"""lakelayer: bronze → silver → gold table pipelines on Spark.

The package is split by role:

* ``sources``   – readers and writers (CSV, JSON, Parquet, JDBC, partitioned tables).
* ``functions`` – column expressions (timestamps, keys, URL decoding, ...).
* ``operators`` – reusable DataFrame → DataFrame operations (cleaning, joins,
  aggregates, period averages, top-k, profiling, language scoring).
* ``plans``     – the shipping, activity and environment pipelines composed
  from the operators.
* ``streaming`` – Structured Streaming and incremental-load jobs of those plans.
* ``jobs``      – runnable jobs that read a folder of input tables, write the
  layers they own and return the resulting table.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
