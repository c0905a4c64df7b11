"""Traffic, latency and error summaries over a typed log.

Every summary is a partial-then-final hash aggregate: each task combines its
rows before the shuffle, so a hot key (one path with a third of the rows)
costs one partial row per task, not a skewed reducer.  Means are computed as
an exact integer sum over a count, which matches SQL engines bit for bit
instead of depending on the order of floating-point additions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.columns import ERROR_STATUS, grade_expr, is_error

# Rows that one task of a full listing sorts.
SORTED_AT_ONCE = 1_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_of(c) -> Column:
    """Mean of the non-NULL values; NULL when there are none."""
    return F.try_divide(F.sum(_c(c)), F.count(_c(c)))


def order_by_frequency(groups: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Sort grouped counts by count descending, ties by key ascending, NULL last."""
    return groups.orderBy(F.desc(count), F.asc_nulls_last(key))


def order_by_keys(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Sort ascending by ``keys`` with NULLs first, as the windowed reports are listed.

    ``rows`` is the size of ``df``, counted when not given.  It sets the number of sort
    tasks: adaptive execution sizes them by compressed bytes, of which rows with long runs of
    equal keys have few, so that a task would sort many times its size in memory.
    """
    order = [F.asc_nulls_first(k) for k in keys]
    rows = df.count() if rows is None else rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // SORTED_AT_ONCE))
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def select_columns(df: DataFrame, columns) -> DataFrame:
    """Narrow to ``columns`` and rename: a list of names, or a mapping name -> alias."""
    if isinstance(columns, dict):
        return df.select(*[F.col(c).alias(a) for c, a in columns.items()])
    return df.select(*columns)


def count_by(df: DataFrame, key: str) -> DataFrame:
    """``(key, count)`` per distinct key value, NULL being its own group.

    Sorted by count descending, ties by key ascending with NULL last.
    """
    return order_by_frequency(df.groupBy(key).agg(F.count(F.lit(1)).alias("count")), key)


def requests_by_path(typed: DataFrame) -> DataFrame:
    """Requests per exact path text."""
    return count_by(typed, S.PATH)


def requests_by_status(typed: DataFrame) -> DataFrame:
    """Requests per typed status code."""
    return count_by(typed, S.STATUS)


def requests_by_method(typed: DataFrame) -> DataFrame:
    """Requests per method text (case matters); request log only."""
    return count_by(typed, S.METHOD)


def requests_by_grade(typed: DataFrame, **grading) -> DataFrame:
    """Requests per latency grade; a grade with no rows has no row."""
    graded = typed.select(grade_expr(S.LATENCY, **grading).alias("grade"))
    return count_by(graded, "grade")


def mean_latency(typed: DataFrame) -> DataFrame:
    """One row: ``average_response_time_ms`` over non-NULL latencies."""
    return typed.agg(mean_of(S.LATENCY).alias("average_response_time_ms"))


def error_rate(typed: DataFrame, error_status: int = ERROR_STATUS) -> DataFrame:
    """One row: ``error_rate``, error rows over all rows; NULL when empty."""
    return typed.agg(
        F.try_divide(F.count_if(is_error(S.STATUS, error_status)), F.count(F.lit(1))).alias(
            "error_rate"
        )
    )


def row_counts(typed: DataFrame, status: int | None = 200, error_status: int = ERROR_STATUS) -> DataFrame:
    """One row of counts from a single pass: all rows, one status, each class."""
    err = is_error(S.STATUS, error_status)
    return typed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(S.STATUS).eqNullSafe(F.lit(status))).alias("status_rows"),
        F.count_if(err).alias("error_rows"),
        F.count_if(~err).alias("non_error_rows"),
    )


def _rate_by(typed: DataFrame, key: Column, name: str, error_status: int) -> DataFrame:
    err = is_error(S.STATUS, error_status)
    return typed.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(err).alias("errors"),
        F.try_divide(F.count_if(err), F.count(F.lit(1))).alias("error_rate"),
        mean_of(S.LATENCY).alias("average_response_time_ms"),
    )


def hourly_traffic(typed: DataFrame, error_status: int = ERROR_STATUS) -> DataFrame:
    """Requests, errors, error rate and mean latency per hour of day."""
    return _rate_by(typed, F.hour(F.col(S.TIMESTAMP)), "hour", error_status).orderBy(
        F.asc_nulls_last("hour")
    )


def error_rate_by_path(typed: DataFrame, error_status: int = ERROR_STATUS) -> DataFrame:
    """Requests, errors, error rate and mean latency per exact path."""
    return _rate_by(typed, F.col(S.PATH), S.PATH, error_status).orderBy(
        F.desc("requests"), F.asc_nulls_last(S.PATH)
    )


# Sections of the long traffic report, in report order.
PATH_SECTION = "requests_by_path"
STATUS_SECTION = "requests_by_status_code"
METHOD_SECTION = "request_by_method"
MEAN_SECTION = "average_response_time"
RATE_SECTION = "error_rate"
SECTION_ORDER = (PATH_SECTION, STATUS_SECTION, METHOD_SECTION, MEAN_SECTION, RATE_SECTION)

REPORT_COLUMNS = ("section", "key", "count", "value")


def order_report(report: DataFrame) -> DataFrame:
    """Sort a long report by section order, then count descending, then key."""
    rank = F.array_position(F.array(*[F.lit(s) for s in SECTION_ORDER]), F.col("section"))
    return report.orderBy(rank, F.desc_nulls_last("count"), F.asc_nulls_last("key"))


def partial_counts(typed: DataFrame, keys, error_status: int = ERROR_STATUS) -> DataFrame:
    """Per-row partial figures that add up to every report figure.

    ``keys`` are kept as they are; ``_count``, ``_lat_sum``, ``_lat_n`` and
    ``_errors`` sum to the requests, latency sum, non-NULL latencies and
    errors of any group of rows.  A streaming job keeps these sums per key
    as its state.
    """
    lat = F.col(S.LATENCY)
    return typed.select(
        *keys,
        F.lit(1).cast("bigint").alias("_count"),
        lat.cast("bigint").alias("_lat_sum"),
        lat.isNotNull().cast("bigint").alias("_lat_n"),
        is_error(S.STATUS, error_status).cast("bigint").alias("_errors"),
    )


TOTAL_SECTION = "_total"
_EMPTY_SCALARS = [(MEAN_SECTION, None, None, None), (RATE_SECTION, None, None, None)]
_REPORT_SCHEMA = "section string, key string, count bigint, value double"


def _row(section, key, count, value):
    return F.struct(
        (F.lit(section) if isinstance(section, str) else section).alias("section"),
        key.cast("string").alias("key"),
        count.cast("bigint").alias("count"),
        value.cast("double").alias("value"),
    )


def report_from_partials(partials: DataFrame, with_method: bool = False) -> DataFrame:
    """The long report ``(section, key, count, value)`` from partial figures.

    One ``GROUPING SETS`` aggregate computes every figure: one set per
    report section plus the empty set for the totals, so the input is read
    and shuffled once, with map-side partial aggregation.  The total group
    turns into the two scalar rows, mean latency and error rate.  An empty
    input has no total group, so two NULL scalar rows are added when the
    input has no row at all; that check reads at most one row.
    """
    keys = [S.PATH, S.STATUS] + ([S.METHOD] if with_method else [])
    sections = [PATH_SECTION, STATUS_SECTION] + ([METHOD_SECTION] if with_method else [])
    groups = partials.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.sum("_count").alias("count"),
        F.sum("_lat_sum").alias("_lat_sum"),
        F.sum("_lat_n").alias("_lat_n"),
        F.sum("_errors").alias("_errors"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
    )
    section = F.lit(TOTAL_SECTION)
    key = F.lit(None).cast("string")
    for k, name in reversed(list(zip(keys, sections))):
        grouped_here = F.col(f"_g_{k}") == 0
        section = F.when(grouped_here, F.lit(name)).otherwise(section)
        key = F.when(grouped_here, F.col(k).cast("string")).otherwise(key)
    null = F.lit(None)
    scalar_rows = F.array(
        _row(MEAN_SECTION, null, null, F.try_divide(F.col("_lat_sum"), F.col("_lat_n"))),
        _row(RATE_SECTION, null, null, F.try_divide(F.col("_errors"), F.col("count"))),
    )
    group_row = F.array(_row(section, key, F.col("count"), null))
    rows = groups.select(F.inline(F.when(section == TOTAL_SECTION, scalar_rows).otherwise(group_row)))
    blank = partials.sparkSession.createDataFrame(_EMPTY_SCALARS, _REPORT_SCHEMA)
    blank = blank.where(~partials.select(F.lit(1)).exists())
    return order_report(rows.unionByName(blank))


def traffic_report(typed: DataFrame, with_method: bool = False, error_status: int = ERROR_STATUS) -> DataFrame:
    """Requests per path and status (and method), mean latency, error rate.

    One long table ``(section, key, count, value)``: group rows carry a key
    and count, the two scalar rows a value.  The log is scanned once.
    """
    keys = [S.PATH, S.STATUS] + ([S.METHOD] if with_method else [])
    return report_from_partials(partial_counts(typed, keys, error_status), with_method)
