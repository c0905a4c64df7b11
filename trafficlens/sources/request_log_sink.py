"""Appending batches of log rows to a CSV log folder.

Each call writes new files only (Spark's append mode names every file by a
fresh job id), so earlier files are never rewritten and a file-source
stream sees each batch exactly once.  Every file carries the header.  Fields
are written as text with RFC 4180 quoting and no trimming, so commas,
quotes, carriage returns and non-ASCII text read back unchanged with
:func:`trafficlens.sources.csv_logs.read_log_folder`; NULL is written as an
empty unquoted field and reads back as NULL; empty text is quoted and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.sources.csv_logs import CSV_OPTIONS

# Readers take a file with line breaks in its fields as one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def log_text(df: DataFrame, fields=S.REQUEST_LOG_FIELDS) -> DataFrame:
    """Render log columns as text: ISO timestamps to the second, decimal ints."""
    out = []
    for f in fields:
        c = F.col(f)
        kind = dict(df.dtypes)[f]
        if kind.startswith("timestamp"):
            c = F.translate(F.substring(c.cast("string"), 1, 19), " ", "T")  # the wall-clock time as it stands
        elif kind != "string":
            c = c.cast("string")
        out.append(c.alias(f))
    return df.select(*out)


def append_log(batch: DataFrame, folder: str, fields=S.REQUEST_LOG_FIELDS) -> None:
    """Append one batch of log rows to ``folder``, creating it when missing.

    Only the log's own columns are written, in header order; other columns
    (such as ``received_at``) are not part of the log.
    """
    (
        log_text(batch, fields)
        .write.mode("append")
        .options(maxRecordsPerFile=str(ROWS_PER_FILE), header="true", quoteAll="false", escapeQuotes="true", **CSV_OPTIONS)
        .csv(folder)
    )


def append_request_log(batch: DataFrame, folder: str) -> None:
    """Append request-log rows (timestamp, method, path, status, latency)."""
    append_log(batch, folder, S.REQUEST_LOG_FIELDS)


def append_web_log(batch: DataFrame, folder: str) -> None:
    """Append web-log rows (timestamp, user_id, path, status, latency)."""
    append_log(batch, folder, S.WEB_LOG_FIELDS)
