"""Live all-time traffic summaries over a growing CSV log folder.

Instead of re-reading the whole log for every report, a Structured Streaming
job reads each new file of the log folder once and keeps, per key
(``method, path, status_code`` for the request log, ``path, status_code``
for the web log), four running sums: requests, latency sum, non-NULL
latencies and errors.  The report's sections and scalars are all sums of
those, so the report is a small batch query over the state table.

* Progress (which files were read) and the aggregation state live in the
  checkpoint folder, so a stopped job resumes without losing or recounting
  a file.
* There is no watermark: figures are all-time totals, so a late line counts
  whenever it arrives.
* Every trigger publishes the complete state table with ``foreachBatch`` as a
  new Parquet folder.  Readers take the latest folder whose write was
  committed, so a broken or running publish leaves the last full state in
  place, and a trigger replayed after a failure publishes the same table again.

State grows with the number of distinct keys, which grows with distinct
paths; on a cluster use the RocksDB state store provider for large state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.typing import typed_log
from trafficlens.operators.summaries import partial_counts, report_from_partials
from trafficlens.sources.csv_logs import stream_log_folder

REQUEST_KEYS = (S.METHOD, S.PATH, S.STATUS)
WEB_KEYS = (S.PATH, S.STATUS)


def summary_state(text: DataFrame, keys) -> DataFrame:
    """Sums per key from raw (all-text) log rows; running sums when they are a stream."""
    partials = partial_counts(typed_log(text), list(keys))
    return partials.groupBy(*keys).agg(
        F.sum("_count").alias("_count"),
        F.sum("_lat_sum").alias("_lat_sum"),
        F.sum("_lat_n").alias("_lat_n"),
        F.sum("_errors").alias("_errors"),
    )


def run_live_summary(
    spark: SparkSession,
    log_folder: str,
    state_path: str,
    checkpoint_path: str,
    fields=S.REQUEST_LOG_FIELDS,
    keys=REQUEST_KEYS,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process every file not yet seen in ``log_folder``, then stop.

    Uses ``trigger(availableNow=True)``: run it on a schedule, or after each
    batch lands, and it picks up where the checkpoint left off.

    ``state_partitions`` sets how many partitions the aggregation state has.
    Spark fixes that number when the checkpoint is first created, from the
    shuffle-partition setting at start, and keeps it on every restart; the
    setting is applied for that start only and then restored.
    """

    def publish(state: DataFrame, epoch_id: int) -> None:
        state.write.parquet(f"{state_path}/state-{epoch_id:012d}-{uuid.uuid4().hex}")

    writer = (
        summary_state(stream_log_folder(spark, log_folder, fields, max_files_per_trigger), keys)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_SCHEMA = (
    "method string, path string, status_code int, _count bigint, _lat_sum bigint, _lat_n bigint, _errors bigint"
)


def latest_state(spark: SparkSession, state_path: str) -> str | None:
    """The newest committed state folder, or None when nothing was ever published."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{state_path}/state-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    done = [(m.getModificationTime(), m.getPath().getParent().toString()) for m in found]
    return max(done)[1] if done else None


def live_report(spark: SparkSession, state_path: str, with_method: bool = True) -> DataFrame:
    """The long report ``(section, key, count, value)`` from published state.

    Before the first trigger has published anything the report is that of
    an empty log.  A published state that cannot be read is an error.
    """
    latest = latest_state(spark, state_path)
    if latest:
        state = spark.read.parquet(latest)
    else:
        state = spark.createDataFrame([], STATE_SCHEMA)
        if not with_method:
            state = state.drop(S.METHOD)
    return report_from_partials(state, with_method)


def live_request_summary(
    spark: SparkSession, log_folder: str, state_path: str, checkpoint_path: str, state_partitions: int | None = None
) -> DataFrame:
    """Bring the request-log summary up to date and return the report."""
    run_live_summary(
        spark, log_folder, state_path, checkpoint_path, S.REQUEST_LOG_FIELDS, REQUEST_KEYS,
        state_partitions=state_partitions,
    )
    return live_report(spark, state_path, with_method=True)


def live_traffic_summary(
    spark: SparkSession, log_folder: str, state_path: str, checkpoint_path: str, state_partitions: int | None = None
) -> DataFrame:
    """Bring the web-log summary up to date and return the report."""
    run_live_summary(
        spark, log_folder, state_path, checkpoint_path, S.WEB_LOG_FIELDS, WEB_KEYS,
        state_partitions=state_partitions,
    )
    return live_report(spark, state_path, with_method=False)
