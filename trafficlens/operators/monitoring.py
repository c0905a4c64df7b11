"""Operational views of a log: error bursts, release impact, latency percentiles, unusual hours, load.

All of them aggregate rows before anything is ordered or compared, so a path
or a minute with a large share of the log costs a few partial rows per task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.clock import epoch_micros, from_epoch_micros, slot_start
from trafficlens.functions.columns import ERROR_STATUS, is_error
from trafficlens.operators.ordering import running_totals
from trafficlens.operators.summaries import mean_of
from trafficlens.session import reliable_checkpoint

MINUTE = 60 * 1_000_000
HOUR = 60 * MINUTE

# Size parameter of the latency sketches.  At 8000 a percentile's rank is off by
# less than 0.001 with more than 99% confidence; smaller paths are kept exactly.
SKETCH_SIZE = 8000
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def error_bursts(
    typed: DataFrame, window_minutes: int = 5, threshold: float = 0.25, error_status: int = ERROR_STATUS
) -> DataFrame:
    """Minutes whose trailing window has an error rate above ``threshold``.

    A minute's window is that minute and the ``window_minutes - 1`` before it.
    Rows without a timestamp are left out.  Requests are counted per minute
    first; each minute's counts then go to the windows that contain it, so a
    minute without requests of its own is reported too when its window qualifies.
    """
    minutes = (
        typed.where(F.col(S.TIMESTAMP).isNotNull())
        .groupBy(slot_start(epoch_micros(S.TIMESTAMP), MINUTE).alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(is_error(S.STATUS, error_status)).alias("_e"))
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(window_minutes - 1))).alias("_ahead")
    windows = (
        minutes.select("*", ahead)
        .groupBy((F.col("_minute") + F.col("_ahead") * F.lit(MINUTE)).alias("_minute"))
        .agg(F.sum("_n").alias("requests"), F.sum("_e").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )
    return windows.where(F.col("error_rate") > threshold).select(
        from_epoch_micros("_minute").alias("minute"), "requests", "errors", "error_rate"
    )


def release_impact(typed: DataFrame, released_at: str, error_status: int = ERROR_STATUS) -> DataFrame:
    """Requests, error rate and mean latency of every path before and after a release.

    ``released_at`` is a wall-clock time such as ``2026-01-16T12:00:00``; rows at
    that time count as after it, rows without a timestamp are left out.  A path
    seen in one period only has 0 requests and NULL figures in the other.
    """
    at = F.lit(released_at).cast("timestamp_ntz")
    periods = {"before": F.col(S.TIMESTAMP) < at, "after": F.col(S.TIMESTAMP) >= at}
    figures = {"requests": {}, "error_rate": {}, "average_response_time_ms": {}}
    for name, inside in periods.items():
        requests = F.count_if(inside)
        figures["requests"][name] = requests
        figures["error_rate"][name] = F.try_divide(
            F.count_if(inside & is_error(S.STATUS, error_status)), requests
        )
        figures["average_response_time_ms"][name] = mean_of(F.when(inside, F.col(S.LATENCY)))
    return (
        typed.where(F.col(S.TIMESTAMP).isNotNull())
        .groupBy(S.PATH)
        .agg(*[col.alias(f"{name}_{figure}") for figure, cols in figures.items() for name, col in cols.items()])
    )


def latency_sketches(typed: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(path, requests, sketch)``: a mergeable summary of each path's latencies.

    Store one such table per part of the log (a day, say) and combine them with
    :func:`merge_latency_sketches`; the log itself need not be read again.
    """
    return typed.groupBy(S.PATH).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(S.LATENCY).alias("measured"),
        F.kll_sketch_agg_bigint(F.col(S.LATENCY).cast("bigint"), size).alias("sketch"),
    )


def merge_latency_sketches(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per path from the summaries of several log parts."""
    return sketches.groupBy(S.PATH).agg(
        F.sum("requests").alias("requests"),
        F.sum("measured").alias("measured"),
        F.kll_merge_agg_bigint("sketch", size).alias("sketch"),
    )


def latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile per path; NULL for a path without latencies."""
    some = F.col("measured") > 0
    return sketches.select(
        S.PATH,
        "requests",
        *[
            F.when(some, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).cast("int").alias(name)
            for name, q in PERCENTILES.items()
        ],
    )


def _median(values) -> Column:
    """Median of an array of numbers; the mean of the middle two for an even count."""
    in_order, n = F.sort_array(values), F.size(values)
    middle = [F.get(in_order, F.floor(k / 2).cast("int")) for k in (n - 1, n)]
    return (middle[0] + middle[1]) / 2


def seasonal_anomalies(typed: DataFrame, threshold: float = 5) -> DataFrame:
    """Clock hours in which a path had far more or far fewer requests than usual at that time of day.

    ``usual_requests`` is the median over all days of the log for that hour of the day, and ``spread`` the
    median distance from it, at least 1.  An hour is reported if it is further away than ``threshold``
    spreads.  Days without requests to the path count as 0, so a silent hour is reported too.
    Rows without a timestamp are left out.  Each path and hour of the day is one row with a
    number for each day.
    """
    day, hour = F.col(S.TIMESTAMP).cast("date").alias("_day"), F.hour(S.TIMESTAMP).alias("_hour")
    counts = reliable_checkpoint(
        typed.where(F.col(S.TIMESTAMP).isNotNull()).groupBy(S.PATH, day, hour).agg(F.count(F.lit(1)).alias("_n"))
    )
    days = sorted(r["_day"] for r in counts.select("_day").distinct().collect())
    if not days:
        days = [datetime.date(1970, 1, 1)]  # an empty log has no hours either
    found = F.map_from_entries(F.collect_list(F.struct("_day", "_n")))
    usual = (
        counts.groupBy(S.PATH, "_hour")
        .agg(found.alias("_by_day"))
        .withColumn("_daily", F.transform(F.array(*map(F.lit, days)), lambda d: F.struct(
            d.alias("day"), F.coalesce(F.try_element_at("_by_day", d), F.lit(0)).cast("bigint").alias("requests")
        )))
        .withColumn("usual_requests", _median(F.col("_daily.requests")))
    )
    distance = F.transform("_daily.requests", lambda n: F.abs(n - F.col("usual_requests")))
    spread = usual.withColumn("spread", F.greatest(_median(distance), F.lit(1.0)))
    far = F.filter("_daily", lambda d: F.abs(d["requests"] - F.col("usual_requests")) > threshold * F.col("spread"))
    return spread.select(S.PATH, "_hour", F.explode(far).alias("_d"), "usual_requests", "spread").select(
        S.PATH,
        (F.col("_d.day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("_hour"))).alias("hour_start"),
        "_d.requests",
        "usual_requests",
        "spread",
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Per clock hour, the most requests in flight at one moment, and its first moment.

    ``requests`` has ``started_at`` (included) and ``ended_at`` (excluded).  Rows
    without an end, or ending no later than they start, are left out.  Starts
    and ends are netted per moment, and the running total over all moments is
    computed in range partitions, so a crowded hour is shared by many tasks.
    Only the table with one row per hour is then read in a single window.
    """
    start, end = epoch_micros("started_at"), epoch_micros("ended_at")
    changes = F.array(
        F.struct(start.alias("_us"), F.lit(1).alias("_change")), F.struct(end.alias("_us"), F.lit(-1).alias("_change"))
    )
    moments = (
        requests.where(F.col("ended_at") > F.col("started_at"))
        .select(F.inline(changes))
        .groupBy("_us")
        .agg(F.sum("_change").alias("_change"))
    )
    levels = running_totals(moments, [F.asc("_us")], {"_level": F.col("_change")})
    hours = levels.groupBy(slot_start("_us", HOUR).alias("_hour")).agg(
        F.min("_us").alias("_first"),
        F.max(F.struct("_level", (-F.col("_us")).alias("_neg"))).alias("_peak"),
        F.max_by("_level", "_us").alias("_last"),
    )
    in_time = Window.orderBy("_hour")
    hours = hours.select(
        "*",
        F.coalesce(F.lag("_last").over(in_time), F.lit(0)).alias("_carried"),
        F.lead("_hour").over(in_time).alias("_next"),
    )
    # Requests carried into the hour are its level until its first change.
    carried_wins = (F.col("_first") > F.col("_hour")) & (F.col("_carried") >= F.col("_peak._level"))
    busy = hours.select(
        "_hour",
        F.when(carried_wins, F.col("_carried")).otherwise(F.col("_peak._level")).alias("_n"),
        F.when(carried_wins, F.col("_hour")).otherwise(-F.col("_peak._neg")).alias("_at"),
    )
    # Hours without any change keep the level that the last change left.
    gaps = hours.where((F.col("_last") > 0) & (F.col("_next") > F.col("_hour") + HOUR))
    step = F.lit(HOUR).cast("bigint")
    quiet = gaps.select(
        F.explode(F.sequence(F.col("_hour") + step, F.col("_next") - step, step)).alias("_hour"),
        F.col("_last").alias("_n"),
    ).select("_hour", "_n", F.col("_hour").alias("_at"))
    return (
        busy.unionByName(quiet)
        .where(F.col("_n") > 0)
        .select(
            from_epoch_micros("_hour").alias("hour_start"),
            F.col("_n").cast("bigint").alias("peak_in_flight"),
            from_epoch_micros("_at").alias("peak_at"),
        )
    )
