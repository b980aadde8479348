"""Landfall: turn landed files and event logs into analysis-ready tables on Apache Spark.

The package is a library of functions from DataFrames to DataFrames (and Columns to Columns):

* ``landfall.sources``   - reading landed files: stages, delimited dialects, JSON documents, game logs.
* ``landfall.functions`` - column expressions: JSON fields, time, IP addresses, text, geography.
* ``landfall.operators`` - reusable relational operators: range joins, merges, keys, event pairing.
* ``landfall.plans``     - end-to-end jobs built from the above (log enrichment, sessions, shop, trails...).
* ``landfall.streaming`` - the same jobs run incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "storage"]
