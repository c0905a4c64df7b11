"""Column names and schemas of the two log variants.

The web log carries ``user_id`` and the service's request log carries
``method``; otherwise they share the same four request columns.  Raw logs
keep every field as text, exactly as it appears in the CSV files, and
:func:`trafficlens.functions.typing.typed_log` fixes the types.
"""

from __future__ import annotations

from pyspark.sql import types as T

TIMESTAMP = "timestamp"
USER_ID = "user_id"
METHOD = "method"
PATH = "path"
STATUS = "status_code"
LATENCY = "response_time_ms"
REQUEST_ID = "request_id"
RECEIVED_AT = "received_at"

# CSV header of the web log and of the request log, in file order.
WEB_LOG_FIELDS = (TIMESTAMP, USER_ID, PATH, STATUS, LATENCY)
REQUEST_LOG_FIELDS = (TIMESTAMP, METHOD, PATH, STATUS, LATENCY)


def text_schema(fields) -> T.StructType:
    """All-text schema for a CSV log: every field is a nullable string."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


WEB_LOG_TEXT = text_schema(WEB_LOG_FIELDS)
REQUEST_LOG_TEXT = text_schema(REQUEST_LOG_FIELDS)

# Typed web log, as produced from the raw table with a request_id column.
TYPED_WEB_LOG = T.StructType(
    [
        T.StructField(REQUEST_ID, T.LongType(), True),
        T.StructField(TIMESTAMP, T.TimestampNTZType(), True),
        T.StructField(USER_ID, T.StringType(), True),
        T.StructField(PATH, T.StringType(), True),
        T.StructField(STATUS, T.IntegerType(), True),
        T.StructField(LATENCY, T.IntegerType(), True),
    ]
)

# Typed request log as stored by the request-log Parquet job.
TYPED_REQUEST_LOG = T.StructType(
    [
        T.StructField(TIMESTAMP, T.TimestampNTZType(), True),
        T.StructField(METHOD, T.StringType(), True),
        T.StructField(PATH, T.StringType(), True),
        T.StructField(STATUS, T.IntegerType(), True),
        T.StructField(LATENCY, T.IntegerType(), True),
        T.StructField(RECEIVED_AT, T.TimestampNTZType(), True),
    ]
)

# Columns typed by typed_log; all others pass through unchanged.
TYPED_COLUMNS = (TIMESTAMP, STATUS, LATENCY)
