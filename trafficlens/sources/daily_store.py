"""A typed web-log store by day that takes batches in any order, any number of times.

Batches are appended: rows whose request is already stored are left out
first, so loading a batch again, or after a failure half way, adds only what is
missing.  Copies of a request carry the same timestamp, hence the same day, and
only the days of the batch are read to find them.  Rows with a field that
does not type go to a quarantine with their original texts.

A rollup holds each day's figures per path and follows the store day by day.
:func:`forget_visitors` clears user ids from store and quarantine.

One job at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens import schema as S
from trafficlens.functions.typing import PARSERS
from trafficlens.functions.columns import is_error
from trafficlens.session import join_small, reliable_checkpoint

DAY = "day"
FAILED = "failed_columns"
# Folder of a quarantined row: the columns that failed, joined.
FAULT = "fault"
STORE_SCHEMA = T.StructType([*S.TYPED_WEB_LOG.fields, T.StructField(DAY, T.DateType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField(S.REQUEST_ID, T.LongType()),
        *S.WEB_LOG_TEXT.fields,
        T.StructField(FAILED, T.ArrayType(T.StringType())),
        T.StructField(FAULT, T.StringType()),
    ]
)
ROLLUP_SCHEMA = T.StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": name, "type": kind, "nullable": True, "metadata": {}}
            for name, kind in (
                (S.PATH, "string"), ("requests", "long"), ("errors", "long"), ("timed_requests", "long"),
                ("response_time_ms_sum", "long"), (DAY, "date"),
            )
        ],
    }
)


def _open(spark: SparkSession, path: str, schema: T.StructType, *keys: str) -> DataFrame:
    """The table at ``path``, created empty when there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*keys).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _in_folders(key: str, values: list) -> Column:
    """Whether a row lies in the folders of these ``key`` values, None included."""
    found = F.col(key).isin([v for v in values if v is not None])
    return found | F.col(key).isNull() if None in values else found


def _replace(rows: DataFrame, path: str, key: str) -> None:
    """Write stored ``rows`` in place of the folders of their ``key``; other folders stay as they are."""
    rows.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)


def load_daily_log(batch: DataFrame, store: str, quarantine: str) -> list:
    """Add a batch of raw web-log rows (all fields text) to the store; return the days it has rows for.

    The store gets one row per request, in one folder per day of its
    timestamp and one for requests without a timestamp.  The quarantine gets one row
    per request with unreadable fields, naming them in ``failed_columns``.
    """
    spark = batch.sparkSession
    parsed = {c: parse(F.col(c)) for c, parse in PARSERS.items()}
    failed = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & typed.isNull(), F.lit(c)) for c, typed in parsed.items()])
    )
    rows = reliable_checkpoint(
        batch.select(S.REQUEST_ID, *S.WEB_LOG_FIELDS, failed.alias(FAILED)).dropDuplicates([S.REQUEST_ID])
    )

    known_bad = _open(spark, quarantine, QUARANTINE_SCHEMA, FAULT).select(S.REQUEST_ID)
    bad = rows.where(F.size(FAILED) > 0).join(known_bad, S.REQUEST_ID, "left_anti").withColumn(FAULT, F.array_join(FAILED, "+"))
    bad.select(*QUARANTINE_SCHEMA.names).write.mode("append").partitionBy(FAULT).parquet(quarantine)

    good = rows.where(F.size(FAILED) == 0).withColumns(parsed).withColumn(DAY, F.col(S.TIMESTAMP).cast("date"))
    days = [r[DAY] for r in good.select(DAY).distinct().collect()]
    stored = _open(spark, store, STORE_SCHEMA, DAY).where(_in_folders(DAY, days)).select(S.REQUEST_ID)
    new = good.join(stored, S.REQUEST_ID, "left_anti").select(*STORE_SCHEMA.names)
    new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(store)
    return days


def refresh_rollup(spark: SparkSession, store: str, rollup: str, days: list) -> list:
    """Bring the rollup of ``days`` in line with the store; return the days that had to be rewritten.

    The store only grows, so a day has changed exactly if its number of requests has.  A day
    that a stopped job left behind is found in the same way by the next load that touches it.
    """
    def per_day(table: DataFrame, requests: Column) -> dict:
        return {r[DAY]: r["n"] for r in table.where(_in_folders(DAY, days)).groupBy(DAY).agg(requests.alias("n")).collect()}

    log = spark.read.schema(STORE_SCHEMA).parquet(store)
    now = per_day(log, F.count(F.lit(1)))
    before = per_day(_open(spark, rollup, ROLLUP_SCHEMA, DAY), F.sum("requests"))
    changed = [d for d in days if now.get(d) != before.get(d)]
    if changed:
        figures = log.where(_in_folders(DAY, changed)).groupBy(DAY, S.PATH).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_error(S.STATUS)).alias("errors"),
            F.count(S.LATENCY).alias("timed_requests"),
            F.coalesce(F.sum(S.LATENCY), F.lit(0)).alias("response_time_ms_sum"),
        )
        _replace(figures.select(*ROLLUP_SCHEMA.names), rollup, DAY)
    return changed


def read_rollup(spark: SparkSession, rollup: str) -> DataFrame:
    """``(day, path, requests, errors, timed_requests, response_time_ms_sum)``; all figures add up over days and paths."""
    return spark.read.schema(ROLLUP_SCHEMA).parquet(rollup).select(DAY, *ROLLUP_SCHEMA.names[:-1])


def forget_visitors(users: DataFrame, store: str, quarantine: str) -> None:
    """Clear the ids in ``users(user_id)`` from every stored row, in the store and in the quarantine.

    Rows stay, with a NULL ``user_id``.  Only folders that hold one of the ids are written anew.  Loading an
    old batch again does not bring an id back, as its requests are already there.
    """
    spark = users.sparkSession
    listed = reliable_checkpoint(users.select(S.USER_ID).where(F.col(S.USER_ID).isNotNull()).distinct())
    size = listed.count() * 100
    for path, schema, key in ((store, STORE_SCHEMA, DAY), (quarantine, QUARANTINE_SCHEMA, FAULT)):
        rows = _open(spark, path, schema, key)
        held = join_small(rows.select(S.USER_ID, key), listed, S.USER_ID, "left_semi", size)
        folders = [r[key] for r in held.select(key).distinct().collect()]
        if folders:
            marked = join_small(
                rows.where(_in_folders(key, folders)), listed.withColumn("_listed", F.lit(True)), S.USER_ID, "left", size
            )
            cleared = marked.withColumn(S.USER_ID, F.when(F.col("_listed").isNull(), F.col(S.USER_ID)))
            _replace(reliable_checkpoint(cleared.select(*schema.names)), path, key)


def read_daily_log(spark: SparkSession, store: str) -> DataFrame:
    """The whole store with the typed web log's columns."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*S.TYPED_WEB_LOG.names)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Requests set aside, with their original texts and the columns that failed."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).drop(FAULT)
