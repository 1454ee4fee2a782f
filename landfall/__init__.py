"""landfall: stream ingestion and its analytics on Spark.

``sources`` read topics and configuration, ``functions`` and ``operators``
hold the column expressions and DataFrame operators, ``sinks`` write text
folders, warehouse tables, keyed tables and topics, ``streaming`` runs the
jobs as Structured Streaming queries, and ``plans`` holds the jobs and
reports as functions of ``(spark, root)``.
"""

__version__ = "0.1.0"
