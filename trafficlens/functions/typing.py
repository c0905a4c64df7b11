"""Typing of raw log text: timestamps, status codes and latencies.

Raw logs keep every field as text.  These expressions decide, per field,
whether the text is a valid value:

* timestamp: after trimming white space, ``yyyy-MM-dd``, then ``T`` or one space,
  then ``HH:mm:ss``, optionally ``.`` and 1 to 6 fraction digits, optionally
  ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset.  The offset is dropped so the
  wall-clock time stays, and the value must be a real calendar date and time.
  The result is a zone-less ``timestamp_ntz``, so the session zone changes
  nothing.
* status code and latency: after trimming white space, an optional sign and
  decimal digits within the 32-bit range.  ``12.5``, ``abc``, ``1e3``,
  overflow and blanks are not integers.

Lenient mode turns invalid text into NULL; strict mode reads the table once
beforehand and fails if any non-NULL field would become NULL.  Everything is a built-in
expression, so typing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S

# Accepted timestamp text: date, 'T' or space, time, optional fraction of 1-6
# digits, optional 'Z' or +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
# Accepted integer text: optional sign, then ASCII decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

WHITE_SPACE = " \t\n\x0b\f\r"

MODES = ("lenient", "strict")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text) -> Column:
    """Zone-less timestamp from log text, NULL when the text is not valid.

    The pattern fixes the shape; the cast to ``timestamp_ntz`` then checks
    the calendar and keeps the wall-clock time of text with an offset, so
    one regular expression per value suffices.
    """
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_int(text) -> Column:
    """32-bit integer from log text, NULL when the text is not an integer."""
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


PARSERS = {
    S.TIMESTAMP: parse_timestamp,
    S.STATUS: parse_int,
    S.LATENCY: parse_int,
}


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def strict_guard(df: DataFrame, columns) -> DataFrame:
    """Fail when any listed raw text field does not type.

    Counts the failures of the whole table first, so that a filter applied
    later cannot hide a bad row.
    """
    for row in typing_errors(df.select(*columns)).collect() if columns else ():
        if row["failed_rows"]:
            raise ValueError(
                f"strict typing failed: {row['failed_rows']} fields of {row['column_name']}, such as {row['example']!r}"
            )
    return df


def type_columns(df: DataFrame, columns=S.TYPED_COLUMNS, mode: str = "lenient") -> DataFrame:
    """Type the listed columns in place; other columns pass through."""
    _check_mode(mode)
    present = [c for c in columns if c in df.columns]
    if mode == "strict":
        df = strict_guard(df, present)
    return df.withColumns({c: PARSERS[c](F.col(c)) for c in present})


def typed_log(raw: DataFrame, mode: str = "lenient") -> DataFrame:
    """Type a raw web log or request log.

    ``timestamp`` becomes ``timestamp_ntz``, ``status_code`` and
    ``response_time_ms`` become ``int``; every other column (request_id,
    user_id, method, path, received_at, ...) passes through unchanged and in
    place.  Repeated rows are kept.
    """
    return type_columns(raw, S.TYPED_COLUMNS, mode)


def typing_errors(raw: DataFrame) -> DataFrame:
    """Validation report: how many fields of each typed column fail typing.

    One row per typed column present in ``raw``: ``present_rows`` counts
    non-NULL text, ``failed_rows`` the text that typing turns into NULL, and
    ``example`` the smallest failing text in code point order.  A strict load
    succeeds exactly when every ``failed_rows`` is 0.  One pass, one row of
    aggregates, then unpivoted.
    """
    present = [c for c in S.TYPED_COLUMNS if c in raw.columns]
    aggs = []
    for c in present:
        raw_c = F.col(c)
        failed = raw_c.isNotNull() & PARSERS[c](raw_c).isNull()
        aggs += [
            F.count(raw_c).alias(f"{c}__present"),
            F.count_if(failed).alias(f"{c}__failed"),
            F.min(F.when(failed, raw_c)).alias(f"{c}__example"),
        ]
    totals = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__present").alias("present_rows"),
                F.col(f"{c}__failed").alias("failed_rows"),
                F.col(f"{c}__example").alias("example"),
            )
            for c in present
        ]
    )
    return totals.select(F.inline(rows))
