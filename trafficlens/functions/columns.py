"""Row-level columns added to a typed log: labels, hours, grades, filters.

All are built-in expressions except :func:`grade_with_udf`, which runs a
caller's Python rule through an Arrow-batched UDF for rules that fixed
thresholds cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S

# First HTTP status counted as an error.
ERROR_STATUS = 400
# Latency grade bounds in milliseconds (inclusive upper bounds) and labels:
# fast, normal and slow, in Korean as the service reports them.
FAST_MAX_MS = 50
NORMAL_MAX_MS = 150
GRADE_LABELS = ("빠름", "보통", "느림")


def is_error(status=S.STATUS, error_status: int = ERROR_STATUS) -> Column:
    """True for an error status; a NULL status is not an error (never NULL)."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c >= error_status, F.lit(False))


def error_label(df: DataFrame, error_status: int = ERROR_STATUS) -> DataFrame:
    """Add ``label``: 1.0 when status_code >= 400, else 0.0 (also for NULL)."""
    return df.withColumn("label", is_error(S.STATUS, error_status).cast("double"))


def hour_of_day(df: DataFrame) -> DataFrame:
    """Add ``hour`` (0-23) of the zone-less timestamp; NULL for NULL time."""
    return df.withColumn("hour", F.hour(F.col(S.TIMESTAMP)))


def grade_expr(
    latency=S.LATENCY,
    fast_max: int = FAST_MAX_MS,
    normal_max: int = NORMAL_MAX_MS,
    labels: Sequence[str] = GRADE_LABELS,
) -> Column:
    """Grade latency: <= fast_max, <= normal_max, above; NULL stays NULL."""
    c = F.col(latency) if isinstance(latency, str) else latency
    fast, normal, slow = labels
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c <= fast_max, F.lit(fast))
        .when(c <= normal_max, F.lit(normal))
        .otherwise(F.lit(slow))
    )


def latency_grade(
    df: DataFrame,
    fast_max: int = FAST_MAX_MS,
    normal_max: int = NORMAL_MAX_MS,
    labels: Sequence[str] = GRADE_LABELS,
) -> DataFrame:
    """Add ``grade`` from response_time_ms with fixed, parameterised bounds."""
    return df.withColumn("grade", grade_expr(S.LATENCY, fast_max, normal_max, labels))


def threshold_rule(
    fast_max: int = FAST_MAX_MS,
    normal_max: int = NORMAL_MAX_MS,
    labels: Sequence[str] = GRADE_LABELS,
) -> Callable[[int], str]:
    """The default row rule: the same grading as :func:`latency_grade`."""
    fast, normal, slow = labels

    def rule(ms: int) -> str:
        if ms <= fast_max:
            return fast
        if ms <= normal_max:
            return normal
        return slow

    return rule


def grade_with_udf(df: DataFrame, rule: Callable[[int], str] | None = None) -> DataFrame:
    """Add ``grade`` computed by a Python rule from one integer latency.

    A NULL latency gives NULL without calling the rule.  The rule runs in an
    Arrow-batched Python UDF; prefer :func:`latency_grade` whenever the rule
    is a pair of thresholds, since it stays in the JVM.
    """
    rule = rule or threshold_rule()

    def apply(ms):
        return None if ms is None else rule(int(ms))

    udf = F.udf(apply, "string", useArrow=True)
    return df.withColumn("grade", udf(F.col(S.LATENCY)))


def filter_rows(df: DataFrame, conditions=None) -> DataFrame:
    """Keep rows meeting every equality condition.

    ``conditions`` is a sequence of ``(column, value)`` pairs; ``value`` is a
    literal, or a :class:`Column` (e.g. ``F.col("other")``) to compare two
    columns.  A comparison with NULL is never true, and text compares exactly.
    The default keeps status 200 requests to ``/catalog``.
    """
    if conditions is None:
        conditions = [(S.STATUS, 200), (S.PATH, "/catalog")]
    for column, value in conditions:
        other = value if isinstance(value, Column) else F.lit(value)
        # A filter drops rows whose condition is NULL, so each equality is
        # its own conjunct and can be pushed into the scan.
        df = df.where(F.col(column) == other)
    return df
