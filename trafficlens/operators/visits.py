"""Visits: each visitor's requests, split where they pause for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.clock import epoch_micros, from_epoch_micros, slot_start
from trafficlens.functions.columns import ERROR_STATUS, is_error


def visitor_sessions(typed: DataFrame, gap_minutes: int = 30, error_status: int = ERROR_STATUS) -> DataFrame:
    """One row per visit: its times, requests, errors, entry and exit path.

    A request more than ``gap_minutes`` after the user's previous one starts a
    new visit.  Rows without a user or a timestamp are left out.

    Requests of one user within a time slot as wide as the gap always belong to
    the same visit, so they are first aggregated per user and slot.  The
    window that finds the pauses then reads at most one row per user and slot,
    however many requests a crawler or a shared account sends.
    """
    gap = gap_minutes * 60 * 1_000_000
    moment = F.struct("_us", S.REQUEST_ID, S.PATH)
    slots = (
        typed.where(F.col(S.USER_ID).isNotNull() & F.col(S.TIMESTAMP).isNotNull())
        .withColumn("_us", epoch_micros(S.TIMESTAMP))
        .groupBy(S.USER_ID, slot_start("_us", gap).alias("_slot"))
        .agg(
            F.min(moment).alias("_first"),
            F.max(moment).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.count_if(is_error(S.STATUS, error_status)).alias("_e"),
        )
    )
    in_time = Window.partitionBy(S.USER_ID).orderBy("_slot")
    pause = F.col("_first._us") - F.lag("_last._us").over(in_time)
    visits = (
        slots.withColumn("_new", (pause > gap).cast("int"))
        .withColumn("_visit", F.coalesce(F.sum("_new").over(in_time), F.lit(0)))
        .groupBy(S.USER_ID, "_visit")
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.sum("_n").alias("requests"),
            F.sum("_e").alias("errors"),
        )
    )
    return visits.select(
        S.USER_ID,
        from_epoch_micros("_first._us").alias("started_at"),
        from_epoch_micros("_last._us").alias("ended_at"),
        "requests",
        "errors",
        F.col(f"_first.{S.PATH}").alias("entry_path"),
        F.col(f"_last.{S.PATH}").alias("exit_path"),
    )
