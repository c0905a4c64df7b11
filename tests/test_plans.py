"""Plan shape: pruning, pushdown, no Python stages, no single-task windows."""

from __future__ import annotations

import contextlib
import io
import os

from trafficlens.functions import columns as C
from trafficlens.functions.typing import typed_log
from trafficlens.operators import summaries as SU
from trafficlens.operators import windows as W
from trafficlens.sources import parquet_store as P


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_partition_read_prunes_directories(spark, small_tables, scratch):
    typed = typed_log(spark.read.parquet(os.path.join(small_tables, "web_log.parquet")))
    path = os.path.join(scratch, "by-status")
    P.write_partitioned(typed, path)
    plan = plan_of(P.scan_partition(spark, path, 200))
    assert "PartitionFilters: [isnotnull(status_code" in plan and "= 200)" in plan
    plan_null = plan_of(P.scan_partition(spark, path, None))
    assert "PartitionFilters: [isnull(status_code" in plan_null


def test_text_filters_reach_the_scan(spark, small_tables):
    raw = spark.read.parquet(os.path.join(small_tables, "web_log.parquet"))
    plan = plan_of(C.filter_rows(typed_log(raw)))
    assert "EqualTo(path,/catalog)" in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    raw = spark.read.parquet(os.path.join(small_tables, "web_log.parquet"))
    assert "ReadSchema: struct<path:string>" in plan_of(SU.requests_by_path(raw))
    assert "ReadSchema: struct<response_time_ms:string>" in plan_of(SU.mean_latency(typed_log(raw)))


def test_fixed_grades_stay_in_the_jvm(spark, small_tables):
    typed = typed_log(spark.read.parquet(os.path.join(small_tables, "web_log.parquet")))
    assert "EvalPython" not in plan_of(C.latency_grade(typed))
    assert "ArrowEvalPython" in plan_of(C.grade_with_udf(typed))


def test_traffic_report_scans_the_log_once(spark, small_tables):
    raw = spark.read.parquet(os.path.join(small_tables, "web_log.parquet"))
    plan = plan_of(SU.traffic_report(typed_log(raw)))
    full_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ReadSchema: struct<>" not in line]
    assert len(full_scans) == 1


def test_windows_avoid_single_partition_shuffles(spark, small_tables):
    typed = typed_log(spark.read.parquet(os.path.join(small_tables, "web_log.parquet")))
    moving = W.latency_moving_average(typed, 4)
    assert moving.rdd.getNumPartitions() == 4
    assert "SinglePartition" not in plan_of(moving)
    rank_plan = plan_of(W.latency_rank(typed))
    assert "Window" not in rank_plan.split("BroadcastExchange")[0]
