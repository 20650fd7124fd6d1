"""shopflow: a real-time shop warehouse on Spark DataFrames and Structured Streaming.

The package turns raw shop inputs (app log messages, database change
envelopes, routed order streams and dimension version logs) into the
warehouse tables and dashboard reports:

* ``functions``  column expressions (time parts, labels, money, JSON helpers)
* ``operators``  DataFrame -> DataFrame logic for logs, changes, dimensions,
                 orders and reports; no I/O
* ``sources``    readers and writers: topics, keyed and daily tables,
                 archives, exactly-once commits, JDBC
* ``streaming``  the stateful streaming forms of the same operators
* ``plans``      jobs that wire sources, operators and sinks together, and
                 the ``(spark, folder)`` entry points of every query
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
