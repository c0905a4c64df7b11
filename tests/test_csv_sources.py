"""CSV log readers and the log appender against plain-Python parsing."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficlens import schema as S
from trafficlens.sources import csv_logs
from trafficlens.sources.request_log_sink import append_request_log, append_web_log

WEB_HEADER = "timestamp,user_id,path,status_code,response_time_ms"

# Made-up log files for this test: CRLF endings, a byte-order mark, upper
# case headers, quoted commas and quotes, short and long lines, empty lines.
FILES = {
    1: "\ufeff" + WEB_HEADER + "\r\n"
    "2026-01-01T00:00:01,u0001,/a,200,12\r\n"
    '2026-01-01T00:00:02,,"/tags/red,blue",200,5\r\n'
    "\r\n"
    '2026-01-01T00:00:03,u0002,"/say/""hi""",404\r\n',
    2: WEB_HEADER.upper() + "\n"
    "2026-01-01T00:00:04,u0003,/b,500,7,extra\n"
    "\n"
    "junk,u0004, /c ,abc,12.5\n"
    ",,,,\n"
    "\n",
    3: WEB_HEADER + "\n",
    4: WEB_HEADER + "\n" + "".join(f"2026-01-02T00:00:{i % 60:02d},u{i:04d},/p/{i},200,{i}\n" for i in range(300)),
}


def expected_rows(files):
    out = []
    for file_id, text in files.items():
        for line_no, line in enumerate(text.split("\n"), start=1):
            if line.endswith("\r"):
                line = line[:-1]
            if line_no == 1 or line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            fields = (fields + [None] * 5)[:5]
            out.append((file_id, line_no, *[f if f not in ("", None) else None for f in fields]))
    return out


def write_files(root, files):
    for file_id, text in files.items():
        folder = os.path.join(root, f"file_id={file_id}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)


@pytest.mark.parametrize("split_bytes", [None, 256])
def test_scan_log_csv_matches_python(spark, scratch, split_bytes):
    write_files(scratch, FILES)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    if split_bytes:
        spark.conf.set(key, str(split_bytes))
    try:
        df = csv_logs.scan_web_log_csv(spark, scratch)
        got = df.select("file_id", "line_no", *S.WEB_LOG_FIELDS).collect()
        parts = df.rdd.getNumPartitions()
    finally:
        spark.conf.set(key, old)
    assert as_bag(got) == as_bag(expected_rows(FILES))
    if split_bytes:
        assert parts > len(FILES)


def test_scan_rejects_other_header(spark, scratch):
    write_files(scratch, {7: "timestamp,method,path,status_code,response_time_ms\n2026-01-01T00:00:00,GET,/,200,1\n"})
    with pytest.raises(Exception, match="not a log file with header"):
        csv_logs.scan_web_log_csv(spark, scratch).collect()


def test_append_round_trip(spark, scratch):
    # Made-up request-log rows with awkward text in every field.
    rows = [
        ("2026-01-01T00:00:00", "GET", "/a,b", " 200 ", "12"),
        ("2026-01-01T00:00:01", "POST", '/say/"hi"', None, "abc"),
        (None, "get", "/café\r/x", "500", None),
        ("2026-01-01T00:00:02", "HEAD", "/line\nbreak", "307", "0"),
    ]
    batch = spark.createDataFrame(rows, "timestamp string, method string, path string, status_code string, response_time_ms string")
    folder = os.path.join(scratch, "log")
    append_request_log(batch, folder)
    first_files = set(os.listdir(folder))
    append_request_log(batch.limit(2), folder)
    assert first_files < set(os.listdir(folder))
    back = csv_logs.read_log_folder(spark, folder)
    assert as_bag(back.collect()) == as_bag(rows + rows[:2])
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                assert f.readline().rstrip("\n") == ",".join(S.REQUEST_LOG_FIELDS)


def test_read_folder_rejects_wrong_variant(spark, scratch):
    batch = spark.createDataFrame(
        [("2026-01-01T00:00:00", "u0001", "/", "200", "1")],
        "timestamp string, user_id string, path string, status_code string, response_time_ms string",
    )
    append_web_log(batch, scratch + "/web")
    with pytest.raises(Exception):
        csv_logs.read_log_folder(spark, scratch + "/web", S.REQUEST_LOG_FIELDS).collect()


def test_append_types_timestamps_as_iso_text(spark, scratch):
    from trafficlens.functions.typing import typed_log

    typed = spark.createDataFrame(
        [("2026-01-01 10:11:12", "GET", "/", 200, 15)],
        "timestamp string, method string, path string, status_code int, response_time_ms int",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    append_request_log(typed, scratch + "/log")
    text = csv_logs.read_log_folder(spark, scratch + "/log").first()
    assert text["timestamp"] == "2026-01-01T10:11:12"
    assert typed_log(csv_logs.read_log_folder(spark, scratch + "/log")).first()["response_time_ms"] == 15


def test_empty_text_null_and_skipped_hours_read_back(spark, scratch):
    from trafficlens.sources.csv_logs import read_log_folder
    from trafficlens.sources.request_log_sink import append_request_log

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql(
            "SELECT timestamp_ntz'2026-03-08 02:30:00' AS timestamp, '' AS method, NULL AS path, 200 AS status_code, 5 AS response_time_ms"
        )
        append_request_log(rows, f"{scratch}/log")
        got = [tuple(r) for r in read_log_folder(spark, f"{scratch}/log").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2026-03-08T02:30:00", "", None, "200", "5")]


def test_line_numbers_do_not_depend_on_the_splits_at_run_time(spark, scratch):
    from trafficlens import schema as S
    from trafficlens.sources.csv_logs import scan_log_csv

    lines = [f"2026-01-01T00:00:00,u1,/{i},200,{i}" for i in range(3000)]
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("\n".join([",".join(S.WEB_LOG_FIELDS), *lines]) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "20000")
        scan = scan_log_csv(spark, scratch, S.WEB_LOG_FIELDS)
        spark.conf.set(key, "7000")
        got = {r["line_no"]: r["path"] for r in scan.collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {i + 2: f"/{i}" for i in range(3000)}


def test_mixed_folder_is_read_without_storing_lines(spark, scratch, monkeypatch):
    # Made-up files: a web log, a request log with a repeated header line and lines of white space, and neither.
    request_header = ",".join(S.REQUEST_LOG_FIELDS)
    files = {
        **FILES,
        5: f"{request_header}\r\n2026-01-01T00:00:01,GET,/a\r\n{request_header}\r\n  \n\t\r\n\r\n\n'x,\"POST\",/b\\,200,\"7\"\r\n",
        6: " \n" + request_header + "\n1,2,3,4,5\n",
        7: "something else\nx\n",
    }
    write_files(scratch + "/log", files)
    monkeypatch.setattr(csv_logs, "stored_compressed", None)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "256")
    try:
        found = csv_logs.scan_mixed_folder(spark, scratch + "/log")
        web = [tuple(r) for r in found.web_log.select("file_id", *S.WEB_LOG_FIELDS).collect()]
        requests = [tuple(r) for r in found.request_log.select("file_id", *S.REQUEST_LOG_FIELDS).collect()]
        skipped = {(r["file_id"], r["lines"]) for r in found.skipped.collect()}
    finally:
        spark.conf.set(key, old)
    assert as_bag(web) == as_bag([(r[0], *r[2:]) for r in expected_rows(FILES)])
    assert as_bag(requests) == as_bag([(r[0], *r[2:]) for r in expected_rows({5: files[5]})])
    assert skipped == {(6, 3), (7, 2)}
