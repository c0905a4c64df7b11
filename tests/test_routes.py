"""Every report by its route, over stored tables and over a folder of raw CSV files."""

from __future__ import annotations

import os

import pytest

from tests.conftest import as_bag, duck
from trafficlens.plans import catalog, reports, routes

REQUEST_HEADER = "timestamp,method,path,status_code,response_time_ms"
WEB_HEADER = "timestamp,user_id,path,status_code,response_time_ms"

# Made-up folder: web logs in two files, one request log, one file that is no log.
FILES = {
    "1": f"{WEB_HEADER}\n2026-01-05T10:00:00,u1,/a,200,10\n2026-01-05T10:00:01,u1,/a,500,30\n",
    "2": f"\ufeff{WEB_HEADER.upper()}\r\n2026-01-05T10:00:00,,,oops,\r\n",
    "3": f"{REQUEST_HEADER}\n2026-01-05T10:00:00,GET,/b,200,7\n2026-01-05T10:00:00,GET,/b,200,7\n",
    "4": "time;status\n1;2\n\n",
}


def write_folder(root, files):
    for file_id, text in files.items():
        os.makedirs(f"{root}/file_id={file_id}")
        with open(f"{root}/file_id={file_id}/log.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root


def test_log_folder_report(spark, scratch):
    found = reports.report_log_folder(spark, write_folder(scratch, FILES), "file_id").collect()
    web, requests = "web_log", "request_log"
    assert as_bag(found) == as_bag(
        [
            (web, "requests_by_path", "/a", 2, None),
            (web, "requests_by_path", None, 1, None),
            (web, "requests_by_status_code", "200", 1, None),
            (web, "requests_by_status_code", "500", 1, None),
            (web, "requests_by_status_code", None, 1, None),
            (web, "average_response_time", None, None, 20.0),
            (web, "error_rate", None, None, 1 / 3),
            (requests, "requests_by_path", "/b", 2, None),
            (requests, "requests_by_status_code", "200", 2, None),
            (requests, "request_by_method", "GET", 2, None),
            (requests, "average_response_time", None, None, 7.0),
            (requests, "error_rate", None, None, 0.0),
            (None, "skipped_files", "4", 3, None),
        ]
    )


def test_log_folder_report_reads_the_lines_of_both_logs_at_once(spark, scratch, monkeypatch):
    summed = []

    def checkpoint(df, keep=reports.reliable_checkpoint):
        summed.append(df._jdf.queryExecution().toString())
        return keep(df)

    monkeypatch.setattr(reports, "reliable_checkpoint", checkpoint)
    report = reports.report_log_folder(spark, write_folder(scratch, FILES), "file_id")
    scans = [plan.split("== Physical Plan ==")[1].count("FileScan csv") for plan in (*summed, report._jdf.queryExecution().toString())]
    assert scans == [1, 0]


def test_log_folder_without_logs_keeps_the_scalar_rows(spark, scratch):
    found = reports.report_log_folder(spark, write_folder(scratch, {"4": FILES["4"]}), "file_id").collect()
    scalars = [(log, s, None, None, None) for log in ("web_log", "request_log") for s in ("average_response_time", "error_rate")]
    assert as_bag(found) == as_bag([*scalars, (None, "skipped_files", "4", 3, None)])


@pytest.fixture(scope="module")
def log_folder(spark, data_dir, tmp_path_factory):
    """The small tables' logs written out as CSV files."""
    root = str(tmp_path_factory.mktemp("logs"))
    con = duck(os.path.join(data_dir, "sf0.001"))
    for name, header in (("web_log", WEB_HEADER), ("request_log", REQUEST_HEADER)):
        con.execute(f"COPY (SELECT {header} FROM {name}) TO '{root}/{name}.csv' (HEADER)")
    return root


# Routes whose report does not depend on request ids, with the job that states its rows.
EXACT = {
    "web-logs": "report_traffic",
    "request-logs": "report_requests",
    "web-logs-sql": "report_traffic_sql",
    "web-logs-window": "report_windows",
    "web-logs-cached": "report_traffic_cached",
    "web-logs-udf": "report_grades",
    "web-logs-partition": "report_partitions",
}


def test_unknown_route(spark, small_tables):
    with pytest.raises(ValueError, match="known routes"):
        routes.report_by_route(spark, small_tables, "nothing")


def test_cache_is_released_after_a_failure(spark, small_tables):
    typed = catalog.typed_web_log(spark, small_tables)
    with pytest.raises(RuntimeError), reports.cached_log(typed) as log:
        assert log.is_cached
        raise RuntimeError("made up for the test")
    assert not typed.is_cached
