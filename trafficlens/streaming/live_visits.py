"""Visits reported once they have ended, from a web-log folder that keeps growing.

A Structured Streaming job reads each new file once and keeps every visitor's open
visits as session windows.  A visit ends when its visitor has paused for longer than the
gap, but it is reported only after the log has moved on by ``max_delay_minutes`` more, so
that lines which arrive late still count.  Its state then goes, so state grows with the
visits that are open at one time and not with the log.

Ended visits are appended to a Parquet folder through Spark's file sink, which records
the files of every finished batch: after a failure no visit is lost or reported twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.clock import epoch_micros, from_epoch_micros
from trafficlens.functions.columns import ERROR_STATUS, is_error
from trafficlens.functions.typing import typed_log
from trafficlens.sources.csv_logs import stream_log_folder

VISITS = (
    "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint, errors bigint, "
    "entry_path string, exit_path string"
)


def ended_visits(
    text_stream: DataFrame, gap_minutes: int = 30, max_delay_minutes: int = 60, error_status: int = ERROR_STATUS
) -> DataFrame:
    """One row per ended visit from a stream of raw (all-text) web-log rows.

    A request more than ``gap_minutes`` after the user's previous one starts a new visit.
    Rows without a user or a timestamp are left out.  Of requests at the very same time, the
    alphabetically first path counts as the earlier one.
    """
    typed = typed_log(text_stream).where(F.col(S.USER_ID).isNotNull() & F.col(S.TIMESTAMP).isNotNull())
    # Watermarks need instants; wall-clock times are taken as UTC on the way in and out.
    steps = typed.select(
        S.USER_ID, S.PATH, S.STATUS, F.timestamp_micros(epoch_micros(S.TIMESTAMP)).alias("_at")
    ).withWatermark("_at", f"{max_delay_minutes} minutes")
    # Session windows that touch merge, so a pause of exactly the gap does not end a visit.
    visit = F.session_window("_at", f"{gap_minutes} minutes")
    step = F.struct("_at", S.PATH)
    found = steps.groupBy(S.USER_ID, visit).agg(
        F.min(step).alias("_first"),
        F.max(step).alias("_last"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error(S.STATUS, error_status)).alias("errors"),
    )
    return found.select(
        S.USER_ID,
        from_epoch_micros(F.unix_micros("_first._at")).alias("started_at"),
        from_epoch_micros(F.unix_micros("_last._at")).alias("ended_at"),
        "requests",
        "errors",
        F.col(f"_first.{S.PATH}").alias("entry_path"),
        F.col(f"_last.{S.PATH}").alias("exit_path"),
    )


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the start of a stream, which keeps them; then restored."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_live_visits(
    spark: SparkSession,
    log_folder: str,
    visits_path: str,
    checkpoint_path: str,
    gap_minutes: int = 30,
    max_delay_minutes: int = 60,
    state_partitions: int | None = None,
) -> int:
    """Process every file not yet seen in ``log_folder``, append the visits that have ended, and stop.

    Returns how many groups of lines came more than ``max_delay_minutes`` late, after their
    visit had been reported.  They are in the log but in no visit here; if there
    are any, :func:`trafficlens.operators.visits.visitor_sessions` over the log gives full figures.

    ``state_partitions`` is fixed when the checkpoint is first created.
    """
    # A visitor with very many requests is first merged within each task that reads them.
    values = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
    if state_partitions:
        values["spark.sql.shuffle.partitions"] = str(state_partitions)
    visits = ended_visits(stream_log_folder(spark, log_folder, S.WEB_LOG_FIELDS), gap_minutes, max_delay_minutes)
    writer = (
        visits.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    with _settings(spark, values):
        query = writer.start(visits_path)
    query.awaitTermination()
    return sum(state.numRowsDroppedByWatermark for batch in query.recentProgress for state in batch.stateOperators)


def read_visits(spark: SparkSession, visits_path: str) -> DataFrame:
    """All visits reported so far; none before the first has ended."""
    return spark.read.schema(VISITS).parquet(visits_path)
