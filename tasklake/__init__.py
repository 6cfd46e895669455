"""Task-lifecycle data on Spark.

tasklake processes the tables of a multi-tenant task scheduler -- tasks, queue
entries, job attempts, API requests and a row-change feed -- as Spark
DataFrames. It derives each task's lifecycle state, validates and quarantines
exports, answers listing, lookup and delete requests in bulk, selects batches
to enqueue, maintains listing snapshots and audit trails, and lays tables out
by tenant and month.

Layout:

* ``sources``   -- declared schemas, typed readers and versioned sinks.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- jobs that read a table folder, run operators and write.
* ``streaming`` -- Structured Streaming jobs built from the same operators.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
