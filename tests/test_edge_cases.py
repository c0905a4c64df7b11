"""Edge cases on small hand-made logs: bounds, ties, NULLs, empty input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, rows_of
from trafficlens.functions import columns as C
from trafficlens.functions.typing import typed_log, typing_errors
from trafficlens.operators import features as FE
from trafficlens.operators import metrics as M
from trafficlens.operators import summaries as SU
from trafficlens.operators import windows as W
from trafficlens.sources import parquet_store as P

TYPED = "request_id bigint, timestamp timestamp_ntz, user_id string, path string, status_code int, response_time_ms int"
RAW = "request_id bigint, timestamp string, user_id string, path string, status_code string, response_time_ms string"
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def log(spark, rows):
    """A typed log from (path, status, latency) or full rows."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 3:
            full.append((i, T0 + dt.timedelta(seconds=i), "u0001", *r))
        else:
            full.append(r)
    return spark.createDataFrame(full, TYPED)


def test_grade_bounds(spark):
    df = log(spark, [("/", 200, v) for v in (0, 50, 51, 150, 151, None, -1)])
    fixed = [r["grade"] for r in C.latency_grade(df).orderBy("request_id").collect()]
    assert fixed == ["빠름", "빠름", "보통", "보통", "느림", None, "빠름"]
    by_rule = [r["grade"] for r in C.grade_with_udf(df).orderBy("request_id").collect()]
    assert by_rule == fixed


def test_grade_with_caller_rule_skips_nulls(spark):
    def parity(ms):
        assert ms is not None
        return "even" if ms % 2 == 0 else "odd"

    df = log(spark, [("/", 200, v) for v in (1, 2, None)])
    got = [r["grade"] for r in C.grade_with_udf(df, parity).orderBy("request_id").collect()]
    assert got == ["odd", "even", None]


def test_error_bound_and_rate(spark):
    df = log(spark, [("/", s, 10) for s in (200, 399, 400, 500, None)])
    labels = [r["label"] for r in C.error_label(df).orderBy("request_id").collect()]
    assert labels == [0.0, 0.0, 1.0, 1.0, 0.0]
    assert SU.error_rate(df).first()["error_rate"] == pytest.approx(0.4)
    counts = SU.row_counts(df, 200).first().asDict()
    assert counts == {"total_rows": 5, "status_rows": 1, "error_rows": 2, "non_error_rows": 3}


def test_rank_ties_and_nulls(spark):
    df = log(spark, [("/a", 200, v) for v in (300, 300, 100, None)] + [(None, 200, 5), (None, 200, 5)])
    got = sorted(rows_of(W.latency_rank(df)), key=lambda r: (str(r[0]), -(r[1] or -1)))
    assert got == [("/a", 300, 1), ("/a", 300, 1), ("/a", 100, 3), ("/a", None, 4), (None, 5, 1), (None, 5, 1)]
    top = sorted(rows_of(W.latency_top_n_per_path(df, 1)), key=str)
    assert top == sorted([("/a", 300, 1), ("/a", 300, 1), (None, 5, 1), (None, 5, 1)], key=str)


@pytest.mark.parametrize("partitions", [None, 1, 2, 4])
def test_moving_average_frames(spark, partitions):
    start = [(i, T0 + dt.timedelta(seconds=i), "u", f"/p{i}", 200, v) for i, v in enumerate((10, 20, 60, 100))]
    got = W.latency_moving_average(log(spark, start), partitions).orderBy("timestamp").collect()
    assert [r[3] for r in got] == [10.0, 15.0, 30.0, 60.0]
    sparse = [(i, T0 + dt.timedelta(days=3 * i), "u", "/", 200, v) for i, v in enumerate((10, 20, 60, 100))]
    got = W.latency_moving_average(log(spark, sparse), partitions).orderBy("timestamp").collect()
    assert [r[3] for r in got] == [10.0, 15.0, 30.0, 60.0]
    nulls = [(i, T0 + dt.timedelta(seconds=i), "u", "/", 200, v) for i, v in enumerate((10, None, 30))]
    got = W.latency_moving_average(log(spark, nulls), partitions).orderBy("timestamp").collect()
    assert [r[3] for r in got] == [10.0, 10.0, 20.0]


def test_moving_average_equal_timestamps_and_null_time(spark):
    # Several rows in one second, a NULL timestamp and a NULL latency, in
    # shuffled order: the result is the same for every partition count.
    rows = [
        (1, T0, "u", "/b", 200, 30),
        (2, T0, "u", "/a", 200, 20),
        (3, None, "u", "/z", 200, 5),
        (4, T0 + dt.timedelta(seconds=1), "u", "/a", 200, None),
        (5, T0, "u", "/a", 200, 10),
        (6, T0 + dt.timedelta(hours=5), "u", "/a", 200, 70),
        (7, T0, "u", None, 200, 40),
    ]
    df = log(spark, rows).repartition(3)
    expected = [
        (None, "/z", 5, 5.0),
        (T0, None, 40, 22.5),
        (T0, "/a", 10, 55 / 3),
        (T0, "/a", 20, 70 / 3),
        (T0, "/b", 30, 20.0),
        (T0 + dt.timedelta(seconds=1), "/a", None, 25.0),
        (T0 + dt.timedelta(hours=5), "/a", 70, 50.0),
    ]
    for partitions in (1, 2, 3, 7):
        got = W.latency_moving_average(df, partitions).collect()
        got = sorted((tuple(r) for r in got), key=lambda r: (r[0] is not None, r[0] or T0, r[1] is not None, r[1] or "", r[2] or 0))
        assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in expected]
        assert [d for *_, d in got] == pytest.approx([d for *_, d in expected])


def test_empty_log(spark):
    df = spark.createDataFrame([], TYPED)
    assert SU.requests_by_path(df).count() == 0
    assert SU.mean_latency(df).first()[0] is None
    assert SU.error_rate(df).first()[0] is None
    report = rows_of(SU.traffic_report(df))
    assert report == [("average_response_time", None, None, None), ("error_rate", None, None, None)]
    assert SU.row_counts(df).first().asDict() == {
        "total_rows": 0, "status_rows": 0, "error_rows": 0, "non_error_rows": 0
    }


def test_typing_lenient_and_strict(spark):
    # Deliberately malformed log text, made up for this test.
    raw = spark.createDataFrame(
        [
            (1, "2026-01-01T10:00:00", "u", "/", " 200 ", "12"),
            (2, "2026-01-01 10:00:00.5+09:00", "u", "/", "+404", "-1"),
            (3, "junk", "u", "/", "2OO", "12.5"),
            (4, "2026-13-41T25:61:00", "u", "/", "99999999999", "1e3"),
            (5, None, "u", "/", None, None),
            (6, "2026-02-29T00:00:00", "u", "/", "", "abc"),
            (7, "  2026-01-02T03:04:05Z ", "u", "/", "500", "0"),
        ],
        RAW,
    )
    got = rows_of(typed_log(raw).orderBy("request_id").select("timestamp", "status_code", "response_time_ms"))
    assert got == [
        (dt.datetime(2026, 1, 1, 10), 200, 12),
        (dt.datetime(2026, 1, 1, 10, 0, 0, 500000), 404, -1),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (dt.datetime(2026, 1, 2, 3, 4, 5), 500, 0),
    ]
    report = {r["column_name"]: r for r in typing_errors(raw).collect()}
    assert (report["timestamp"]["present_rows"], report["timestamp"]["failed_rows"]) == (6, 3)
    assert report["timestamp"]["example"] == "2026-02-29T00:00:00"
    assert (report["status_code"]["failed_rows"], report["status_code"]["example"]) == (3, "")
    assert (report["response_time_ms"]["failed_rows"], report["response_time_ms"]["example"]) == (3, "12.5")
    with pytest.raises(Exception, match="strict typing failed"):
        typed_log(raw, "strict").collect()
    clean = raw.where(F.col("request_id").isin(1, 2, 5, 7))
    assert typed_log(clean, "strict").count() == 4
    # The strict guard holds even when no typed column is read afterwards.
    with pytest.raises(Exception, match="strict typing failed"):
        typed_log(raw, "strict").select("path").collect()


def test_class_weights(spark):
    df = FE.labelled_log(log(spark, [("/", 200, 1), ("/", 200, 2), ("/", 304, 3), ("/", 500, 4)]))
    got = {r["request_id"]: r["weight"] for r in FE.class_weights(df).collect()}
    assert got[0] == pytest.approx(2 / 3) and got[3] == pytest.approx(2.0)
    assert sum(w for i, w in got.items() if i != 3) == pytest.approx(2.0)
    one_class = FE.labelled_log(log(spark, [("/", 200, 1), ("/", 200, 2)]))
    with pytest.raises(ValueError, match="both classes"):
        FE.class_weights(one_class)


def test_index_ties_null_and_unseen(spark):
    df = log(spark, [(p, 200, 1) for p in ("b", "a", "c", "c", None)])
    index = FE.fit_path_index(df)
    mapping = {r["path"]: (r["count"], r["path_index"]) for r in index.mapping().collect()}
    assert mapping == {"c": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0), None: (1, 3.0)}
    other = log(spark, [(p, 200, 1) for p in ("a", "zzz", None)])
    scored = [r["path_index"] for r in index.transform(other).orderBy("request_id").collect()]
    assert scored == [1.0, 3.0, 3.0]


def test_metrics_example(spark):
    scored = spark.createDataFrame(
        [(1.0, 0.9), (1.0, 0.4), (0.0, 0.4), (0.0, 0.1)], "label double, score double"
    ).withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    assert M.exact_auc(scored) == pytest.approx(0.875)
    counts = M.confusion_counts(scored)
    assert counts["accuracy"] == pytest.approx(0.75) and counts["false_negatives"] == 1
    table, size = M.score_table(scored)
    assert size == 3 and M.counts_at(table, 0.5) == counts
    assert M.counts_at(table, 0.3)["false_negatives"] == 0
    assert M.binned_auc(scored) == pytest.approx(0.875)
    one_class = scored.where(F.col("label") == 1.0)
    assert M.exact_auc(one_class) is None and M.binned_auc(one_class) is None
    assert M.confusion_counts(scored.where(F.lit(False)))["accuracy"] is None


def test_bround_half_even():
    assert M.bround4(0.03125) == 0.0312
    assert M.bround4(0.03135) == 0.0314
    assert M.bround4(None) is None


def test_null_partition(spark, scratch):
    df = log(spark, [("/", 200, 1), ("/", 404, 2), ("/", None, 3), ("/", 200, 4)])
    path = os.path.join(scratch, "by-status")
    P.write_partitioned(df, path)
    dirs = sorted(d for d in os.listdir(path) if d.startswith("status_code="))
    assert dirs == ["status_code=200", "status_code=404", "status_code=__HIVE_DEFAULT_PARTITION__"]
    back = P.scan_parquet(spark, path)
    assert back.columns == df.columns and sorted(rows_of(back)) == sorted(rows_of(df), key=lambda r: r)
    assert [r["request_id"] for r in P.scan_partition(spark, path, None).collect()] == [2]
    assert sorted(r["request_id"] for r in P.scan_partition(spark, path, 200).collect()) == [0, 3]
    alone = spark.read.parquet(os.path.join(path, "status_code=404"))
    assert alone.count() == 1
    # A second write replaces every earlier partition.
    P.write_partitioned(log(spark, [("/", 500, 9)]), path)
    assert rows_of(P.scan_parquet(spark, path).select("status_code")) == [(500,)]


def _python_moving_average(rows):
    """Brute force: sort by (timestamp, path, latency), NULLs first; mean of 3."""
    def key(r):
        ts, path, lat = r
        return (ts is not None, ts or T0, path is not None, path or "", lat is not None, lat or 0)

    ordered = sorted(rows, key=key)
    out = []
    for i, (ts, path, lat) in enumerate(ordered):
        frame = [r[2] for r in ordered[max(0, i - 2): i + 1] if r[2] is not None]
        out.append((ts, path, lat, sum(frame) / len(frame) if frame else None))
    return out


def test_moving_average_splits_a_hot_timestamp(spark):
    import random

    rnd = random.Random(8)
    hot = T0 + dt.timedelta(minutes=5)
    rows = []
    for i in range(900):
        ts = hot if i % 3 == 0 else T0 + dt.timedelta(seconds=rnd.randint(0, 3600))
        lat = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        rows.append((i, ts, "u", rnd.choice(["/a", "/b", None]), 200, lat))
    rows += [(10_000 + i, hot, "u", "/a", 200, 7) for i in range(60)]
    df = log(spark, rows)
    got = W.latency_moving_average(df, 6)
    parts_with_hot = got.where(F.col("timestamp") == F.lit(hot)).select(F.spark_partition_id()).distinct().count()
    assert parts_with_hot > 1
    want = _python_moving_average([(r[1], r[3], r[5]) for r in rows])
    assert as_bag(got.collect()) == as_bag(want)


def test_report_traffic_strict_mode(spark, small_tables):
    from trafficlens.plans import catalog

    with pytest.raises(Exception, match="strict typing failed"):
        catalog.report_traffic(spark, small_tables, mode="strict").collect()
    assert catalog.report_traffic(spark, small_tables).count() > 0
