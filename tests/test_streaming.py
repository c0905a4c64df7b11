"""The live summaries equal the batch reports after appends and restarts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficlens.functions.typing import typed_log
from trafficlens.operators.summaries import traffic_report
from trafficlens.sources.request_log_sink import append_request_log, append_web_log
from trafficlens.streaming import live_summary


def test_request_summary_survives_restarts(spark, small_tables, scratch):
    log = spark.read.parquet(f"{small_tables}/request_log.parquet")
    folder, state, ckpt = (os.path.join(scratch, n) for n in ("log", "state", "ckpt"))
    cut = log.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    first = log.where(F.col("received_at") <= cut)
    second = log.where(F.col("received_at") > cut)
    append_request_log(first, folder)
    after_first = live_summary.live_request_summary(spark, folder, state, ckpt).collect()
    assert as_bag(after_first) == as_bag(traffic_report(typed_log(first), with_method=True).collect())
    append_request_log(second, folder)
    after_second = live_summary.live_request_summary(spark, folder, state, ckpt).collect()
    want = as_bag(traffic_report(typed_log(log), with_method=True).collect())
    assert as_bag(after_second) == want
    # A restart with nothing new changes nothing.
    again = live_summary.live_request_summary(spark, folder, state, ckpt).collect()
    assert as_bag(again) == want


def test_traffic_summary_counts_repeats_each_time(spark, small_tables, scratch):
    web = spark.read.parquet(f"{small_tables}/web_log.parquet")
    folder, state, ckpt = (os.path.join(scratch, n) for n in ("log", "state", "ckpt"))
    append_web_log(web, folder)
    live_summary.live_traffic_summary(spark, folder, state, ckpt)
    append_web_log(web.orderBy("request_id").limit(100), folder)
    got = live_summary.live_traffic_summary(spark, folder, state, ckpt).collect()
    want = traffic_report(typed_log(web.unionByName(web.orderBy("request_id").limit(100)))).collect()
    assert as_bag(got) == as_bag(want)


def test_summary_of_an_empty_folder(spark, scratch):
    folder, state, ckpt = (os.path.join(scratch, n) for n in ("log", "state", "ckpt"))
    os.makedirs(folder)
    got = live_summary.live_request_summary(spark, folder, state, ckpt).collect()
    assert [tuple(r) for r in got] == [("average_response_time", None, None, None), ("error_rate", None, None, None)]


def test_state_partitions_leave_the_session_setting_alone(spark, small_tables, scratch):
    log = spark.read.parquet(f"{small_tables}/request_log.parquet")
    folder, state, ckpt = (os.path.join(scratch, n) for n in ("log", "state", "ckpt"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    append_request_log(log, folder)
    got = live_summary.live_request_summary(spark, folder, state, ckpt, state_partitions=3).collect()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert as_bag(got) == as_bag(traffic_report(typed_log(log), with_method=True).collect())


def test_late_files_and_broken_publishes(spark, scratch):
    folder, state, ckpt = (os.path.join(scratch, n) for n in ("log", "state", "ckpt"))
    rows = [("2026-01-01T00:00:00", "GET", "/a", "200", "5")]
    batch = spark.createDataFrame(rows, "timestamp string, method string, path string, status_code string, response_time_ms string")
    append_request_log(batch, folder)
    live_summary.live_request_summary(spark, folder, state, ckpt)
    seen = set(os.listdir(folder))
    append_request_log(batch, folder)
    ten_days_ago = time.time() - 10 * 86400
    for name in set(os.listdir(folder)) - seen:
        os.utime(os.path.join(folder, name), (ten_days_ago, ten_days_ago))
    want = as_bag(traffic_report(typed_log(batch.unionByName(batch)), with_method=True).collect())
    assert as_bag(live_summary.live_request_summary(spark, folder, state, ckpt).collect()) == want
    # A publish that broke off has no commit mark and is passed over.
    os.makedirs(os.path.join(state, "state-999999999999-broken"))
    assert as_bag(live_summary.live_report(spark, state).collect()) == want
