"""quai: Spark jobs for a regional public-transport data set.

The library reads the raw landing tables of a transit data platform
(station export files as text lines, landed responses of a paged
traffic-report feed, records of three message topics, archived JSON
batches and a line catalog) and answers operational and analytical
questions about them as Spark DataFrame plans.

Layout:

* ``quai.sources``   - reading and writing the landing tables, the HTTP
  feed source, the file-backed topic log and the archive bucket.
* ``quai.functions`` - column expressions: field splitting, feed-time
  parsing, JSON member extraction, text folding.
* ``quai.operators`` - reusable DataFrame transformations (station data
  lines, feed occurrences, current versions, interval sweeps, graph
  iterations).
* ``quai.plans``     - one function per query: ``(spark, tables_root)``
  to a DataFrame.
* ``quai.streaming`` - the Structured Streaming jobs.
"""

__version__ = "0.1.0"
