"""eventide: keyed event-stream and time-series analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, windows, joins and aggregations, so Catalyst plans
and distributes the work.  The ``plans`` package composes the operators
into the jobs and reports described in the README; ``streaming`` runs the
same logic as Structured Streaming queries with checkpoints and
replay-safe sinks.
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]
