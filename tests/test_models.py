"""Models, metrics and the synthetic log: invariants and brute-force checks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.operators import metrics as M
from trafficlens.operators import models
from trafficlens.operators.features import fit_path_index, fit_standardizer
from trafficlens.operators.ordering import running_totals


def test_running_totals_match_plain_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50), rnd.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, k int, v double").repartition(7)
    got = running_totals(df, [F.asc("k"), F.asc("id")], {"c": F.col("v")})
    plain = df.withColumn("c", F.sum("v").over(Window.orderBy("k", "id")))
    g = {r["id"]: r["c"] for r in got.collect()}
    p = {r["id"]: r["c"] for r in plain.collect()}
    assert g.keys() == p.keys()
    assert all(abs(g[i] - p[i]) < 1e-6 for i in g)


def test_exact_auc_matches_pair_count(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.random() < 0.3), round(rnd.random(), 1)) for _ in range(400)]
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    df = spark.createDataFrame(rows, "label double, score double")
    assert M.exact_auc(df) == pytest.approx(wins / (len(pos) * len(neg)))
    assert abs(M.binned_auc(df) - wins / (len(pos) * len(neg))) < 0.005


def test_clusters_invariants(spark, small_tables):
    from trafficlens.functions.typing import typed_log

    typed = typed_log(spark.read.parquet(f"{small_tables}/web_log.parquet"))
    clustered = models.cluster_requests(typed, 3).persist()
    kept = typed.where(F.col(S.STATUS).isNotNull() & F.col(S.LATENCY).isNotNull()).count()
    summary = models.cluster_summary(clustered).collect()
    assert [r["cluster"] for r in summary] == [0, 1, 2]
    assert sum(r["count"] for r in summary) == kept
    means = [r["avg_response_time_ms"] for r in summary]
    assert means == sorted(means)
    # Centroids are the means of their members' standardised features, and
    # (almost) every row is nearest its own centroid.
    index = fit_path_index(typed)
    feats = index.transform(clustered)
    scaler = fit_standardizer(feats, models.CLUSTER_FEATURES)
    cols = scaler.columns_out()
    std = feats.select("cluster", *[c.alias(f"x{i}") for i, c in enumerate(cols)]).collect()
    centers = {}
    for r in std:
        centers.setdefault(r["cluster"], []).append([r["x0"], r["x1"], r["x2"]])
    centroid = {k: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for k, vs in centers.items()}

    def d(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    nearest = sum(
        1 for r in std
        if d([r["x0"], r["x1"], r["x2"]], centroid[r["cluster"]]) <= min(d([r["x0"], r["x1"], r["x2"]], c) for c in centroid.values()) + 1e-9
    )
    assert nearest >= 0.999 * len(std)
    samples = models.cluster_samples(clustered, 10).collect()
    assert len(samples) == 10 and all(r["cluster"] == 0 for r in samples)
    clustered.unpersist()


def test_running_totals(spark):
    from trafficlens.operators import ordering

    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 500), float(rnd.randint(0, 9))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, k int, v double").repartition(5)
    got = ordering.running_totals(df, [F.desc("k"), F.asc("id")], {"c": F.col("v")})
    plain = df.withColumn("c", F.sum("v").over(Window.orderBy(F.desc("k"), F.asc("id"))))
    assert {r["id"]: r["c"] for r in got.collect()} == {r["id"]: r["c"] for r in plain.collect()}
    numbered = ordering.global_row_numbers(df, [F.asc("k"), F.asc("id")], "n")
    ranks = sorted((r["k"], r["id"], r["n"]) for r in numbered.collect())
    assert [n for *_, n in ranks] == list(range(1, 3001))


class Seen(Exception):
    """Carries the rows per partition that an estimator was given."""


class Recorder:
    def __init__(self, *args, **kwargs):
        pass

    def fit(self, df):
        raise Seen([r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()])
