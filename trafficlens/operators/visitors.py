"""Who comes, who comes back, and how far they get: distinct visitors, retention and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.clock import epoch_micros
from trafficlens.functions.columns import ERROR_STATUS, is_error
from trafficlens.session import join_small, reliable_checkpoint

# Log2 of the registers of a visitor sketch.  At 14, counts have a standard error of 0.8%.
SKETCH_REGISTERS = 14
FUNNEL = ("/catalog", "/basket", "/pay")


def week_of(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def _known_visits(typed: DataFrame) -> DataFrame:
    return typed.where(F.col(S.USER_ID).isNotNull() & F.col(S.TIMESTAMP).isNotNull())


def daily_visitor_sketches(typed: DataFrame) -> DataFrame:
    """``(day, path, sketch)``: a mergeable summary of each path's visitors on each day.

    Store it once a day has passed; every later count starts from these rows.  Rows
    without a user or a timestamp are left out.
    """
    day = F.col(S.TIMESTAMP).cast("date").alias("day")
    return _known_visits(typed).groupBy(day, S.PATH).agg(F.hll_sketch_agg(S.USER_ID, F.lit(SKETCH_REGISTERS)).alias("sketch"))


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """``(span, span_start, scope, path, visitors)`` per day, week and month, for each path and the whole site.

    ``sketches`` are those of :func:`daily_visitor_sketches`.  A visitor counts once in each row, so
    spans and the site are merged, never added up.  Site rows have a NULL ``path``.
    """
    day = F.col("day")
    spans = F.array(
        F.struct(F.lit("day").alias("span"), day.alias("span_start")),
        F.struct(F.lit("week").alias("span"), week_of(day).alias("span_start")),
        F.struct(F.lit("month").alias("span"), F.trunc(day, "month").alias("span_start")),
    )
    by_path = sketches.select(F.inline(spans), S.PATH, "sketch").groupBy("span", "span_start", S.PATH)
    paths = by_path.agg(F.hll_union_agg("sketch").alias("sketch"))
    by_day = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    site = by_day.select(F.inline(spans), "sketch").groupBy("span", "span_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    rows = paths.withColumn("scope", F.lit("path")).unionByName(
        site.withColumns({"scope": F.lit("site"), S.PATH: F.lit(None).cast("string")})
    )
    return rows.select("span", "span_start", "scope", S.PATH, F.hll_sketch_estimate("sketch").alias("visitors"))


def visitor_retention(typed: DataFrame) -> DataFrame:
    """``(first_week, weeks_later, visitors, retention)``: who of each week's new visitors comes in later weeks.

    Weeks start on Monday.  A visitor is reduced to the weeks they came in before
    anything is compared, so the size of that list is the length of the log.
    """
    came = _known_visits(typed).groupBy(S.USER_ID).agg(F.collect_set(week_of(F.col(S.TIMESTAMP).cast("date"))).alias("weeks"))
    first = F.array_min("weeks").alias("first_week")
    later = came.select(first, F.explode("weeks").alias("week"))
    counts = later.groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    newcomers = F.max("visitors").over(Window.partitionBy("first_week"))  # all of them came in the first week
    return counts.withColumn("retention", F.col("visitors") / newcomers)


def funnel_conversion(typed: DataFrame, steps: Sequence[str] = FUNNEL, error_status: int = ERROR_STATUS) -> DataFrame:
    """``(step, path, visitors, conversion_rate)``: how many visitors get through ``steps`` in order.

    A request fits a step if its path is the step's or lies below it.  Failed requests, and rows
    without a user or a timestamp, are left out.  Every step finds the first fitting request after
    the one that completed the step before.  That is a minimum for each visitor, so nobody's
    requests are gathered or sorted in one task.
    """
    moment = F.struct(epoch_micros(S.TIMESTAMP).alias("us"), S.REQUEST_ID).alias("moment")
    fits = [(F.col(S.PATH) == step) | F.col(S.PATH).startswith(step + "/") for step in steps]
    kept = _known_visits(typed).where(~is_error(S.STATUS, error_status))
    fitting = F.array_compact(F.array(*[F.when(fit, F.lit(k)) for k, fit in enumerate(fits)])).alias("steps")
    requests = reliable_checkpoint(kept.select(S.USER_ID, moment, fitting).where(F.size("steps") > 0))

    reached, visitors = None, []
    for k in range(len(steps)):
        found = requests.where(F.array_contains("steps", k))
        if reached is not None:
            found = join_small(found, reached, S.USER_ID, "inner", visitors[-1] * 100).where("moment > since")
        reached = reliable_checkpoint(found.groupBy(S.USER_ID).agg(F.min("moment").alias("since")))
        visitors.append(reached.count())
    rows = [
        (k + 1, step, n, n / before if before else None)
        for k, (step, n, before) in enumerate(zip(steps, visitors, [None, *visitors]))
    ]
    return typed.sparkSession.createDataFrame(rows, "step int, path string, visitors bigint, conversion_rate double")
