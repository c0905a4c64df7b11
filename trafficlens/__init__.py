"""trafficlens: Spark DataFrame jobs for HTTP request logs.

The package turns raw request logs (CSV lines or Parquet tables with every
field as text) into typed logs, traffic and latency summaries, window
rankings, partitioned Parquet datasets, live streaming summaries and
failed-request models.  Every operator is a function from DataFrame to
DataFrame so that it composes with ``DataFrame.transform``; only sources and
sinks take paths.  The caller owns the SparkSession.

Subpackages:

* ``functions``  column expressions: typing, labels, grades, URL paths, hashing
* ``sources``    CSV log readers, the CSV log appender, partitioned Parquet,
                 the seeded synthetic log
* ``operators``  summaries, SQL forms, windows, ordering helpers, features,
                 models and metrics
* ``plans``      whole jobs and reports, and table-level entry points
* ``streaming``  incremental all-time summaries over a growing log folder
"""

__version__ = "0.1.0"
