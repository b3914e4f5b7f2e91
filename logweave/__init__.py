"""logweave: log and clickstream analytics on Spark DataFrames and Structured Streaming.

The package is organised by role:

* ``sources``   – typed readers for the stored tables, text files, JDBC and topics.
* ``sinks``     – file, catalog and keyed (upsert) writers.
* ``functions`` – column expressions (normalisation, IP parsing, time keys, JSON).
* ``operators`` – reusable DataFrame -> DataFrame building blocks.
* ``plans``     – the analytics jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` – stream runners, stateful functions and replay-safe sinks.
"""

__version__ = "0.1.0"
