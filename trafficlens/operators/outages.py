"""Outages: unbroken runs of failed requests to one path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.clock import epoch_micros, from_epoch_micros
from trafficlens.functions.columns import ERROR_STATUS, is_error
from trafficlens.operators.ordering import running_totals
from trafficlens.session import join_small, reliable_checkpoint


def path_outages(typed: DataFrame, min_failures: int = 3, error_status: int = ERROR_STATUS) -> DataFrame:
    """Every outage of at least ``min_failures`` requests, with the successes before and after it.

    Requests are ordered by path, time and id, and successes are numbered in that order across all
    paths, in range partitions.  Failures with the same number and path follow the same
    success, so a run is a group, and the success that ends it has the next number.  A busy path is
    spread over many tasks, and so is a long outage.  Repeated rows are one request; rows
    without a timestamp or a status are left out.
    """
    requests = (
        typed.where(F.col(S.TIMESTAMP).isNotNull() & F.col(S.STATUS).isNotNull())
        .groupBy(S.PATH, epoch_micros(S.TIMESTAMP).alias("_us"), S.REQUEST_ID)
        .agg(F.max(is_error(S.STATUS, error_status)).alias("_failed"))
    )
    order = [F.asc_nulls_first(S.PATH), F.asc("_us"), F.asc(S.REQUEST_ID)]
    numbered = reliable_checkpoint(running_totals(requests, order, {"_successes": (~F.col("_failed")).cast("bigint")}))
    failed = F.col("_failed")
    runs = numbered.groupBy(S.PATH, "_successes").agg(
        F.count_if(failed).alias("failures"),
        F.max(F.when(~failed, F.col("_us"))).alias("_before"),
        F.min(F.when(failed, F.struct("_us", S.REQUEST_ID))).alias("_first"),
        F.max(F.when(failed, F.col("_us"))).alias("_last"),
    )
    outages = reliable_checkpoint(runs.where(F.col("failures") >= min_failures))
    # The success that ends a run, looked up from the outages, which are few.
    size = outages.count() * 200
    wanted = outages.select(F.col(S.PATH).alias("_path"), (F.col("_successes") + 1).alias("_next"))
    same = (F.col("_successes") == F.col("_next")) & F.col(S.PATH).eqNullSafe(F.col("_path"))
    ends = join_small(numbered.where(~failed), wanted, same, "left_semi", size).select(
        F.col(S.PATH).alias("_path"), F.col("_successes").alias("_next"), F.col("_us").alias("_after")
    )
    followed = (F.col("_successes") + 1 == F.col("_next")) & F.col(S.PATH).eqNullSafe(F.col("_path"))
    return outages.join(ends, followed, "left").select(
        F.col(f"_first.{S.REQUEST_ID}").alias("first_request_id"),
        S.PATH,
        *[
            from_epoch_micros(c).alias(name)
            for c, name in (("_before", "last_success_at"), ("_first._us", "started_at"), ("_last", "last_failure_at"), ("_after", "recovered_at"))
        ],
        "failures",
    )
