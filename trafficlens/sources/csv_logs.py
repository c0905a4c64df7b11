"""CSV log readers.

Three readers, for three needs:

* :func:`scan_log_csv` reads log files as they land from a server: one CSV
  file each, header first, some with CRLF endings or a byte-order mark.  It
  returns every data line with its file and **line number**, which Spark's
  CSV reader cannot give.  Lines are read with the text source split at LF
  only; each line keeps its position inside its file split through
  ``monotonically_increasing_id``, and a small table with one row per split
  turns positions into line numbers.  Fields are then parsed with
  ``from_csv``.  Files are still split across tasks, so one huge file is not
  one task.
* :func:`scan_mixed_folder` reads a folder that mixes both kinds of log, without line
  numbers and therefore without storing a line.
* :func:`read_log_folder` reads a folder written by
  :func:`trafficlens.sources.request_log_sink.append_log`, with Spark's CSV
  reader and the same quoting rules the writer used.

The first and the last bind columns by the header: every file's first line must name the
expected columns (ignoring a byte-order mark, a trailing carriage return and
letter case) or the job fails with a message naming the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.session import join_small, reliable_checkpoint, stored_compressed

# Quoting shared by the log writer and readers: RFC 4180 style, a doubled
# quote inside a quoted field, no trimming of white space.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A field without quotes and text is NULL, a quoted one without text is empty.  The
# marker stands for NULL inside the reader only; it is a code point that text never holds.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\uffff", "emptyValue": ""}
# Whole lines in one column: the CSV source leaves out each file's first line, which the text source cannot.
LINE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\uffff",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters that Spark's CSV source takes for white space.
BLANKS = "".join(map(chr, range(33)))


def _ddl(fields) -> str:
    return ", ".join(f"`{f}` STRING" for f in fields)


def header_key(line):
    """A header line without byte-order mark or trailing CR, in lower case."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.lower(F.regexp_replace(no_bom, "\r\\z", ""))


def _placed_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Every line with its file, file split and position, and the folder layout's partition columns.

    How Spark splits the files depends on the cores it has at that moment, so positions
    only compare within one run of this scan.
    """
    source = spark.read.option("lineSep", "\n").text(path)
    partition_cols = [c for c in source.columns if c != "value"]
    lines = source.select(
        *partition_cols,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("_line"),
    )
    return lines, partition_cols


def _file_splits(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """One row per file split: its lines, the lines before it and its file's first line."""
    per_split = lines.groupBy(*partition_cols, "source_file", "_start").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("_pos").alias("_first"),
        F.min_by("_line", "_pos").alias("_head"),
    )
    in_file = Window.partitionBy("source_file").orderBy("_start")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    return per_split.withColumns(
        {
            "_before": F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)),
            "_hdr": F.first("_head").over(whole_file),
        }
    )


def _parsed(lines: DataFrame, kept: list[str], fields) -> DataFrame:
    """``kept`` columns and the fields of each ``_line``; empty lines are left out."""
    text = F.regexp_replace("_line", "\r\\z", "")
    parsed = F.from_csv(F.col("_text"), _ddl(fields), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    data = lines.select(*kept, text.alias("_text")).where(F.col("_text") != "")
    return data.select(*kept, parsed.alias("_r")).select(*kept, *[F.col("_r")[f].alias(f) for f in fields])


def scan_log_csv(spark: SparkSession, path: str, fields) -> DataFrame:
    """Data lines of the CSV files under ``path`` with their line numbers.

    Returns any partition columns of the folder layout (for example
    ``file_id`` from ``file_id=<n>`` directories), ``source_file``,
    ``line_no`` and one text column per expected field.  Lines split at LF;
    one trailing CR is removed; empty lines are skipped; fields split at
    commas outside double quotes, a doubled quote inside a quoted field
    becomes one, an empty field is NULL, missing trailing fields are NULL and
    extra fields are dropped.  No trimming or case change.
    """
    fields = tuple(fields)
    lines, partition_cols = _placed_lines(spark, path)
    lines = stored_compressed(lines, "log-lines")  # the positions counted must be those of the lines returned
    bad = F.concat(
        F.lit("not a log file with header '"), F.lit(",".join(fields)), F.lit("': "),
        F.col("source_file"), F.lit(" starts with '"), F.col("_hdr"), F.lit("'"),
    )
    splits = _file_splits(lines, partition_cols)
    checked = F.when(header_key(F.col("_hdr")) == ",".join(fields), F.col("_before")).otherwise(F.raise_error(bad))
    splits = reliable_checkpoint(splits.select("source_file", "_start", "_first", checked.alias("_before")))
    numbered = join_small(lines, splits, ["source_file", "_start"], "inner", splits.count() * 256)
    line_no = (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("int")
    data = numbered.withColumn("line_no", line_no).where("line_no > 1")
    return _parsed(data, [*partition_cols, "source_file", "line_no"], fields)


@dataclass(frozen=True)
class MixedLogs:
    """The logs found in one folder, as text, and the files that are neither log.

    ``both`` has the lines of both logs in one scan, with ``log`` naming theirs: a web log's
    lines have no ``method``, a request log's no ``user_id``.  ``skipped`` has the partition
    columns, ``source_file`` and ``lines``.
    """

    web_log: DataFrame
    request_log: DataFrame
    both: DataFrame
    skipped: DataFrame


def scan_mixed_folder(spark: SparkSession, path: str) -> MixedLogs:
    """Read a folder that mixes web logs, request logs and other files.

    Each file's first line decides what it is; lines are parsed as by :func:`scan_log_csv`.
    One scan finds the first lines, and each log, or both at once, is another scan.  No line is stored.
    """
    lines, partition_cols = _placed_lines(spark, path)
    first_line = F.min_by("_line", F.when(F.col("_start") == 0, F.col("_pos")))
    # Spark's CSV source skips lines of white space, which are data here.
    blank = F.btrim("_line", F.lit(BLANKS)).eqNullSafe("") & ~F.col("_line").isin("", "\r")
    files = reliable_checkpoint(
        lines.groupBy(*partition_cols, "source_file").agg(
            header_key(first_line).alias("_header"), F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("_blank")
        )
    )
    size = files.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_blank"), F.lit(0)).alias("blank")).first()
    data = (
        spark.read.schema("_line string").options(**LINE_OPTIONS).csv(path)
        .select("_line", F.col("_metadata.file_path").alias("source_file"))
    )
    if size["blank"]:
        data = data.unionByName(lines.where(blank).select("_line", "source_file"))

    is_web, is_request = (F.col("_header") == ",".join(f) for f in (S.WEB_LOG_FIELDS, S.REQUEST_LOG_FIELDS))

    def log(wanted, fields, *extra) -> DataFrame:
        own = files.where(wanted).select(*partition_cols, "source_file", *extra)
        return _parsed(join_small(data, own, "source_file", "inner", size["n"] * 256), own.columns, fields)

    name = F.when(is_web, F.lit("web_log")).otherwise(F.lit("request_log")).alias("log")
    # The logs differ in their second field only.
    both = log(is_web | is_request, S.WEB_LOG_FIELDS, name).withColumns(
        {
            S.METHOD: F.when(F.col("log") == "request_log", F.col(S.USER_ID)),
            S.USER_ID: F.when(F.col("log") == "web_log", F.col(S.USER_ID)),
        }
    )
    skipped = files.where(~(is_web | is_request)).select(*partition_cols, "source_file", "lines")
    return MixedLogs(log(is_web, S.WEB_LOG_FIELDS), log(is_request, S.REQUEST_LOG_FIELDS), both, skipped)


def scan_web_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Web-log CSV files: header ``timestamp,user_id,path,status_code,response_time_ms``."""
    return scan_log_csv(spark, path, S.WEB_LOG_FIELDS)


def scan_request_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Request-log CSV files: header ``timestamp,method,path,status_code,response_time_ms``."""
    return scan_log_csv(spark, path, S.REQUEST_LOG_FIELDS)


def read_log_folder(spark: SparkSession, path: str, fields=S.REQUEST_LOG_FIELDS) -> DataFrame:
    """Read a CSV log folder written by the log appender, every field as text.

    The declared all-text schema is checked against each file's header, so a
    web log read as a request log fails instead of reading ``user_id`` as
    ``method``.  ``multiLine`` lets quoted fields hold line breaks.
    """
    return (
        spark.read.schema(S.text_schema(fields))
        .options(header="true", enforceSchema="false", multiLine="true", **READ_OPTIONS)
        .csv(path)
    )


def stream_log_folder(spark: SparkSession, path: str, fields=S.REQUEST_LOG_FIELDS, max_files: int | None = None) -> DataFrame:
    """The same folder as a stream: each new file is read once, as it appears.

    Files count however old they are.  By default Spark would skip those whose
    modification time lies a week behind the newest file it has seen.
    """
    reader = (
        spark.readStream.schema(S.text_schema(fields))
        .options(header="true", enforceSchema="false", multiLine="true", maxFileAge="36500d", **READ_OPTIONS)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(path)
