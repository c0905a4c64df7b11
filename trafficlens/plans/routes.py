"""Run a report by the name of its service route.

The service exposes each report under ``/analytics/<route>``.  A scheduler can
ask for a report by the same name, over stored tables or straight from a folder
of raw CSV logs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.typing import typed_log
from trafficlens.plans import reports as R
from trafficlens.session import work_dir
from trafficlens.sources.csv_logs import scan_mixed_folder


def _report_partitions(typed: DataFrame) -> DataFrame:
    return R.report_partitions(typed, work_dir(typed.sparkSession, "web-log-by-status"), 200)


# Route, the log it reports on, and the report over that log once typed.
ROUTES = {
    "web-logs": ("web_log", R.report_traffic),
    "request-logs": ("request_log", R.report_requests),
    "web-logs-sql": ("web_log", R.report_traffic_sql),
    "web-logs-window": ("web_log", R.report_windows),
    "web-logs-cached": ("web_log", R.report_traffic_cached),
    "web-logs-udf": ("web_log", partial(R.report_grades, use_udf=True)),
    "web-logs-partition": ("web_log", _report_partitions),
    "web-logs-kmeans": ("web_log", R.report_clusters),
    "web-logs-lr": ("web_log", R.report_lr),
    "web-logs-lr-improved": ("web_log", R.report_model_comparison),
    "web-logs-lr-weighted": ("web_log", R.report_lr_weighted),
    "web-logs-gbt": ("web_log", R.report_gbt),
}


def _route(route: str):
    try:
        return ROUTES[route]
    except KeyError:
        raise ValueError(f"unknown route {route!r}; known routes: {', '.join(ROUTES)}") from None


def report_by_route(spark: SparkSession, tables_dir: str, route: str = "web-logs") -> DataFrame:
    """The report served under ``route`` over the stored log tables."""
    log, report = _route(route)
    return report(typed_log(spark.read.parquet(f"{tables_dir.rstrip('/')}/{log}.parquet")))


def report_folder_by_route(spark: SparkSession, folder: str, route: str = "web-logs") -> DataFrame:
    """The report served under ``route`` over the matching CSV files of a log folder.

    Raw lines have no request id, which the models need to split the log, so one is
    derived from each line's fields.  Copies of a line share it and fall on the same side.
    """
    log, report = _route(route)
    lines = getattr(scan_mixed_folder(spark, folder), log)
    fields = S.WEB_LOG_FIELDS if log == "web_log" else S.REQUEST_LOG_FIELDS
    line_id = F.xxhash64(*fields).alias(S.REQUEST_ID)
    return report(typed_log(lines.select(line_id, *fields)))
