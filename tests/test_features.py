"""Scaled features and model scores against figures worked out by hand or in plain Python."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens import session
from trafficlens.operators import features as FE
from trafficlens.operators import windows as W
from trafficlens.plans import catalog


def test_standardized_features_by_hand(spark):
    rows = [(1, [1.0, 7.0, 10.0]), (2, [2.0, 7.0, 20.0]), (3, [3.0, 7.0, 60.0]), (4, [6.0, 7.0, 30.0])]
    table = spark.createDataFrame(rows, "request_id long, features array<double>")
    got = {r["request_id"]: r["features"] for r in FE.standardize_features(table).collect()}
    # Means 3 and 30; squared differences add up to 14 and 1400, over n - 1 = 3.
    first, last = (14 / 3) ** 0.5, (1400 / 3) ** 0.5
    assert got[1] == pytest.approx([-2 / first, 0, -20 / last])
    assert got[2] == pytest.approx([-1 / first, 0, -10 / last])
    assert got[3] == pytest.approx([0, 0, 30 / last])
    assert got[4] == pytest.approx([3 / first, 0, 0])


def _numbered_paths(rows):
    """Path numbers by falling frequency, ties alphabetical, as a dict."""
    counts = {}
    for r in rows:
        if r[S.PATH] is not None:
            counts[r[S.PATH]] = counts.get(r[S.PATH], 0) + 1
    return {p: float(k) for k, p in enumerate(sorted(counts, key=lambda p: (-counts[p], p)))}


def test_test_rows_are_scaled_with_what_training_rows_gave(spark, small_tables):
    typed = catalog.typed_web_log(spark, small_tables)
    rows = typed.withColumn("train", FE.train_side()).where("response_time_ms IS NOT NULL").collect()
    train = [r for r in rows if r["train"]]
    number = _numbered_paths(train)

    def values(r):
        return [number.get(r[S.PATH], float(len(number))), float(r[S.LATENCY])]

    columns = list(zip(*map(values, train)))
    centre, spread = [statistics.fmean(c) for c in columns], [statistics.stdev(c) for c in columns]
    want = sorted((r[S.REQUEST_ID], *[(v - m) / s for v, m, s in zip(values(r), centre, spread)]) for r in rows if not r["train"])
    result = catalog.train_fitted_features(spark, small_tables).select(S.REQUEST_ID, "features").collect()
    got = sorted((r[S.REQUEST_ID], *r["features"]) for r in result)
    assert len(got) == len(want)
    assert all(g == pytest.approx(w) for g, w in zip(got, want))


def test_scores_cover_unseen_paths_and_tell_errors_apart(spark, small_tables):
    typed = catalog.typed_web_log(spark, small_tables)
    labels = typed.select(S.REQUEST_ID, "path", (F.col(S.STATUS) >= 400).alias("failed"), FE.train_side().alias("train"))
    kept = typed.where(F.col(S.LATENCY).isNotNull())
    scored = catalog.score_error_model(spark, small_tables)
    assert scored.count() == kept.count()
    number = _numbered_paths(kept.where(FE.train_side()).collect())
    rows = scored.distinct().join(labels.distinct(), S.REQUEST_ID).collect()
    assert all(r["path_index"] == number.get(r["path"], float(len(number))) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["prediction"] == float(r["score"] > 0.5) for r in rows)
    failed, fine = ([r["score"] for r in rows if bool(r["failed"]) is kind] for kind in (True, False))
    assert statistics.fmean(failed) > statistics.fmean(fine) + 0.05


def test_windows_report_reads_the_log_twice(spark, small_tables):
    raw = spark.read.parquet(os.path.join(small_tables, "web_log.parquet"))
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    counted = catalog.type_log(raw.mapInArrow(count, raw.schema))
    total = raw.count()
    assert W.windows_report(counted).count() == 2 * total
    assert read.value == 2 * total


def test_large_numbering_shuffles_only_rare_paths(spark, monkeypatch):
    rows = [(n, path) for n, path in enumerate(["/a"] * 50 + ["/b"] * 30 + [f"/rare/{i}" for i in range(40)] + [None, "/new"])]
    df = spark.createDataFrame(rows, "request_id long, path string")
    fitted = FE.fit_path_index(df.where("path is null or path != '/new'"))
    want = {r["request_id"]: r["path_index"] for r in fitted.transform(df).collect()}
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", fitted.size_bytes // 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fitted.transform(df)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = joined.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(got) == len(rows) and {r["request_id"]: r["path_index"] for r in got} == want
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
