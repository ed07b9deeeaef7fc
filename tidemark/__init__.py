"""tidemark: Bronze, Silver and Gold data pipelines for trip and news data on Spark.

The package is a set of functions over DataFrames:

* ``sources``   read raw tables with declared schemas, list and land Bronze files.
* ``functions`` column expressions shared by all jobs (months, durations, status text).
* ``operators`` reusable DataFrame steps: column mapping, batch resolution, merges,
  news flattening and multiplication, quality rules, audit views.
* ``sinks``     month-partitioned Parquet tables with create, merge, replace and history.
* ``plans``     Gold, audit, news and Bronze reports as pure DataFrame transforms.
* ``jobs``      end-to-end runs that read raw tables, write Silver tables and return results.
* ``streaming`` the same loads kept current with Structured Streaming.
"""

__version__ = "0.1.0"
