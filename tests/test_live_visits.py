"""Live visits: ended ones are reported once, across restarts, and late lines are counted."""

from __future__ import annotations

import datetime
import os

from tests.conftest import as_bag
from trafficlens.functions.typing import typed_log
from trafficlens.operators.visits import visitor_sessions
from trafficlens.sources.request_log_sink import append_web_log
from trafficlens.streaming.live_visits import read_visits, run_live_visits

ROW = "request_id long, timestamp string, user_id string, path string, status_code string, response_time_ms string"


def _log(spark, *rows):
    """Web-log rows from (time of day, user, path, status)."""
    return spark.createDataFrame(
        [(k, time and f"2026-03-01T{time}", user, path, status, "5") for k, (time, user, path, status) in enumerate(rows)], ROW
    )


def _at(text):
    return datetime.datetime.fromisoformat(f"2026-03-01T{text}")


def test_visits_end_across_restarts(spark, scratch):
    folder, visits, ckpt = (os.path.join(scratch, n) for n in ("log", "visits", "ckpt"))
    first = _log(
        spark,
        ("08:00:00", "a", "/home", "200"),
        ("08:30:00", "a", "/cart", "500"),  # a pause of exactly the gap
        ("08:10:00", "b", "/home", "200"),
        ("08:40:00.000001", "b", "/late", "200"),  # and one just over it
        ("08:20:00", None, "/home", "200"),
        (None, "c", "/home", "200"),
    )
    append_web_log(first, folder)
    assert run_live_visits(spark, folder, visits, ckpt) == 0
    assert read_visits(spark, visits).count() == 0  # nothing is certain yet
    # The visit goes on in the next batch, which also holds a repeated line and ends it.
    second = _log(
        spark, ("08:50:00", "a", "/pay", "200"), ("08:50:00", "a", "/pay", "200"), ("12:00:00", "d", "/home", "404")
    )
    append_web_log(second, folder)
    assert run_live_visits(spark, folder, visits, ckpt) == 0
    want = [
        ("a", _at("08:00:00"), _at("08:50:00"), 4, 1, "/home", "/pay"),
        ("b", _at("08:10:00"), _at("08:10:00"), 1, 0, "/home", "/home"),
        ("b", _at("08:40:00.000001"), _at("08:40:00.000001"), 1, 0, "/late", "/late"),
    ]
    assert as_bag(read_visits(spark, visits).collect()) == as_bag(want)
    # A line for a visit that has been reported is counted as too late and changes nothing.
    append_web_log(_log(spark, ("08:51:00", "a", "/pay", "200")), folder)
    assert run_live_visits(spark, folder, visits, ckpt) == 1
    assert as_bag(read_visits(spark, visits).collect()) == as_bag(want)


def test_ended_visits_equal_the_batch_job(spark, small_tables, scratch):
    folder, visits, ckpt = (os.path.join(scratch, n) for n in ("log", "visits", "ckpt"))
    web = spark.read.parquet(f"{small_tables}/web_log.parquet")
    append_web_log(web, folder)
    end = _log(spark, ("08:00:00", "last", "/home", "200")).selectExpr("* except (timestamp)", "'2999-01-01T00:00:00' timestamp")
    append_web_log(end, folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert run_live_visits(spark, folder, visits, ckpt, state_partitions=3) == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    columns = ("user_id", "started_at", "ended_at", "requests", "errors")
    want = visitor_sessions(typed_log(web)).select(*columns).collect()
    assert len(want) > 100
    assert as_bag(read_visits(spark, visits).select(*columns).collect()) == as_bag(want)


def test_an_empty_folder_has_no_visits(spark, scratch):
    folder, visits, ckpt = (os.path.join(scratch, n) for n in ("log", "visits", "ckpt"))
    os.makedirs(folder)
    assert run_live_visits(spark, folder, visits, ckpt) == 0
    assert read_visits(spark, visits).collect() == []
