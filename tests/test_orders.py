"""Row order of the sorted outputs: counts, keyed listings and samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from trafficlens.operators import summaries
from trafficlens.plans import catalog


def test_counts_sorted_by_count_then_key(spark, small_tables):
    for job, key in [
        (catalog.requests_by_path, "path"),
        (catalog.requests_by_status, "status_code"),
        (catalog.requests_by_method, "method"),
        (catalog.requests_by_grade, "grade"),
        (catalog.sql_requests_by_path, "path"),
        (catalog.sql_requests_by_status, "status_code"),
        (catalog.order_by_frequency, "user_id"),
    ]:
        rows = job(spark, small_tables).collect()
        keys = [(-r["count"], r[key] is None, r[key] if r[key] is not None else "") for r in rows]
        if rows and isinstance(rows[0][key], int):
            keys = [(-r["count"], r[key] is None, r[key] if r[key] is not None else 0) for r in rows]
        assert keys == sorted(keys), job.__name__


def test_keyed_listings_in_order(spark, small_tables):
    ranks = catalog.order_by_keys(spark, small_tables).collect()
    keys = [(r["path"] is not None, r["path"] or "", r["rank"]) for r in ranks]
    assert keys == sorted(keys)
    report = catalog.report_traffic(spark, small_tables).collect()
    sections = [r["section"] for r in report]
    order = ["requests_by_path", "requests_by_status_code", "average_response_time", "error_rate"]
    assert sections == sorted(sections, key=order.index)


def test_samples_are_the_first_rows(spark, small_tables):
    samples = catalog.prediction_samples(spark, small_tables).collect()
    keys = [tuple((v is not None, v if v is not None else "") for v in r) for r in samples]
    assert len(samples) == 10 and keys == sorted(keys)
    clustered = catalog.cluster_samples(spark, small_tables).collect()
    ckeys = [(r["cluster"], r["path"] is not None, r["path"] or "", r["status_code"], r["response_time_ms"]) for r in clustered]
    assert ckeys == sorted(ckeys)


def test_listing_bounds_the_rows_a_task_sorts(spark, monkeypatch):
    monkeypatch.setattr(summaries, "SORTED_AT_ONCE", 100)
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("/p"), F.col("id") % 7)).alias("path"), F.col("id").alias("rank")
    )
    listed = summaries.order_by_keys(df, "path", "rank")
    sizes = listed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 300
    keys = [(r["path"] is not None, r["path"] or "", r["rank"]) for r in listed.collect()]
    assert len(keys) == 5000 and keys == sorted(keys)
