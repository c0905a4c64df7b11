"""Whole reports over a typed log, each returned as one long DataFrame.

A report has several parts (counts per path, a mean, a sample ...).  Each is
flattened into one table with a ``section`` column, and columns a section
does not use are NULL.  Timings are not part of any result.

Model reports fit once and share that fit between their metrics and their
sample.  Their metrics are single numbers, computed by Spark jobs over the
scored test rows, and returned as small DataFrames.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.operators import metrics as M
from trafficlens.operators import models
from trafficlens.operators.sql import sql_traffic_report
from trafficlens.functions.columns import error_label, grade_with_udf
from trafficlens.functions.typing import typed_log
from trafficlens.operators.summaries import (
    error_rate,
    mean_latency,
    order_by_frequency,
    report_from_partials,
    requests_by_grade,
    row_counts,
    traffic_report,
)
from trafficlens.operators.windows import windows_report
from trafficlens.session import reliable_checkpoint, spread_for_reuse
from trafficlens.sources.csv_logs import scan_mixed_folder
from trafficlens.sources.parquet_store import scan_parquet, scan_partition, write_partitioned
from trafficlens.streaming.live_summary import REQUEST_KEYS, summary_state

METRIC_SCHEMA = "auc double, accuracy double, false_negatives bigint, test_rows bigint"
MODEL_REPORT_SCHEMA = (
    "section string, auc double, accuracy double, false_negatives bigint, test_rows bigint, "
    "path string, status_code int, response_time_ms int, label double, prediction double"
)


@contextlib.contextmanager
def cached_log(df: DataFrame):
    """Keep ``df`` cached inside the block and release it afterwards, also on failure."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()



def cached_figures(typed: DataFrame, status: int = 200) -> DataFrame:
    """Several figures computed as separate actions over one cached log.

    Row counts (all, one status, each class), mean latency and error rate,
    each its own job, all reading the cached log instead of the source.
    """
    spark = typed.sparkSession
    with cached_log(typed) as log:
        counts = row_counts(log, status).first().asDict()
        mean = mean_latency(log).first()[0]
        rate = error_rate(log).first()[0]
    return spark.createDataFrame(
        [(counts["total_rows"], counts["status_rows"], counts["error_rows"], counts["non_error_rows"], mean, rate)],
        "total_rows bigint, status_rows bigint, error_rows bigint, non_error_rows bigint, "
        "average_response_time_ms double, error_rate double",
    )


def report_traffic(typed: DataFrame) -> DataFrame:
    """Requests per path and status, mean latency and error rate."""
    return traffic_report(typed)


def report_requests(typed_requests: DataFrame) -> DataFrame:
    """The traffic report for the request log, plus requests per method."""
    return traffic_report(typed_requests, with_method=True)


def report_traffic_sql(typed: DataFrame) -> DataFrame:
    """The traffic report computed through SQL."""
    return sql_traffic_report(typed)


def report_traffic_cached(typed: DataFrame) -> DataFrame:
    """The traffic report from a cached log, materialised before the cache is freed.

    Only the columns the figures read are cached.
    """
    with cached_log(typed.select(S.PATH, S.STATUS, S.LATENCY)) as log:
        return reliable_checkpoint(traffic_report(log))


def report_windows(typed: DataFrame) -> DataFrame:
    """Every request's in-path rank and the three-row moving mean."""
    return windows_report(typed)


def report_grades(typed: DataFrame, use_udf: bool = False) -> DataFrame:
    """Requests per latency grade, graded by the fixed bounds or the row rule.

    The row rule runs once per distinct latency, not once per request.
    """
    if use_udf:
        latencies = typed.groupBy(S.LATENCY).agg(F.count(F.lit(1)).alias("_n"))
        grades = grade_with_udf(latencies).groupBy("grade").agg(F.sum("_n").alias("count"))
        return order_by_frequency(grades, "grade")
    return requests_by_grade(typed)


def report_partitions(typed: DataFrame, path: str, status=200) -> DataFrame:
    """Store by status, then count all stored rows and the rows of ``status``."""
    spark = typed.sparkSession
    write_partitioned(typed, path)
    full = scan_parquet(spark, path).agg(F.count(F.lit(1)).alias("count"))
    part = scan_partition(spark, path, status).agg(F.count(F.lit(1)).alias("count"))
    return full.select(F.lit("full_read").alias("section"), "count").unionByName(
        part.select(F.lit("partition_read").alias("section"), "count")
    )


CLUSTER_REPORT_SCHEMA = (
    "section string, cluster int, count bigint, avg_response_time_ms double, "
    "max_response_time_ms int, min_response_time_ms int, path string, status_code int, response_time_ms int"
)


def clusters_small(typed: DataFrame, k: int = 3, n: int = 10) -> tuple[list, list]:
    """Cluster summary rows and the first ``n`` clustered rows, from one cached fit."""
    narrow = typed.select(S.REQUEST_ID, S.PATH, S.STATUS, S.LATENCY)
    with cached_log(narrow) as log:
        clustered = models.fit_clusters(log, k).assign(log)
        return models.cluster_summary(clustered).collect(), models.cluster_samples(clustered, n).collect()


def report_clusters(typed: DataFrame, k: int = 3, n: int = 10) -> DataFrame:
    """Cluster sizes and latency spread, with a sample of clustered rows.

    The narrow typed input is cached while the model is fitted and both
    parts are computed; both are small (k rows and n rows).
    """
    spark = typed.sparkSession
    summary, samples = clusters_small(typed, k, n)
    rows = [("cluster_summary", *tuple(r), None, None, None) for r in summary]
    rows += [("samples", r["cluster"], None, None, None, None, r[S.PATH], r[S.STATUS], r[S.LATENCY]) for r in samples]
    return spark.createDataFrame(rows, CLUSTER_REPORT_SCHEMA)


def metrics_frame(spark: SparkSession, rows: list[dict], extra: str = "") -> DataFrame:
    schema = (extra + ", " if extra else "") + METRIC_SCHEMA
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def evaluate(typed: DataFrame, preset: str, n_samples: int = 10, **changes) -> tuple[dict, list]:
    """Fit a preset model, then its held-out metrics and first scored rows."""
    spec = models.with_spec(preset, **changes)
    with models.train_and_score(typed, spec) as ev:
        result = M.model_metrics(ev.scored_test, spec.threshold)
        samples = M.prediction_samples(ev.scored_test, n_samples).collect() if n_samples else []
    return result, samples


def model_report(typed: DataFrame, preset: str, n_samples: int = 10) -> DataFrame:
    """Section ``metrics`` (one row) and section ``samples`` from one fit."""
    spark = typed.sparkSession
    result, samples = evaluate(typed, preset, n_samples)
    rows = [("metrics", result["auc"], result["accuracy"], result["false_negatives"], result["test_rows"],
             None, None, None, None, None)]
    rows += [("samples", None, None, None, None, *tuple(r)) for r in samples]
    return spark.createDataFrame(rows, MODEL_REPORT_SCHEMA)


def report_lr(typed: DataFrame) -> DataFrame:
    return model_report(typed, "error_lr")


def report_lr_weighted(typed: DataFrame) -> DataFrame:
    return model_report(typed, "error_lr_weighted")


def report_gbt(typed: DataFrame) -> DataFrame:
    return model_report(typed, "error_gbt")


def report_model_comparison(typed: DataFrame) -> DataFrame:
    """``before`` (error_lr) against ``after`` (hour of day, threshold 0.3)."""
    spark = typed.sparkSession
    results = {}
    with cached_log(models.model_rows(typed, with_hour=True)) as rows:
        for label, preset in (("before", "error_lr"), ("after", "error_lr_hourly")):
            spec = models.PRESETS[preset]
            with models.evaluate_on(rows, spec) as ev:
                results[label] = M.model_metrics(ev.scored_test, spec.threshold)
    return metrics_frame(
        spark, [dict(results["before"], model="before"), dict(results["after"], model="after")], "model string"
    )


def threshold_compare(typed: DataFrame, thresholds=(0.5, 0.3)) -> DataFrame:
    """error_lr's metrics at several thresholds from one fit."""
    spark = typed.sparkSession
    spec = models.PRESETS["error_lr"]
    rows = []
    with models.train_and_score(typed, spec) as ev:
        table, size = M.score_table(ev.scored_test)
        auc = M.bround4(M.auc_from_table(table, size))
        for t in thresholds:
            counts = M.counts_at(table, t)
            rows.append(dict(counts, threshold=float(t), auc=auc, accuracy=M.bround4(counts["accuracy"])))
    return metrics_frame(spark, rows, "threshold double")


BACKTEST_SCHEMA = (
    "week_start date, train_rows bigint, test_rows bigint, auc double, accuracy double, false_negatives bigint"
)


def backtest_error_model(typed: DataFrame) -> DataFrame:
    """error_lr tested on each week after training on all earlier weeks.

    Weeks start on Monday.  Rows without a latency or a timestamp are left out.
    Path numbering, scaling and the model see earlier weeks only.  A week whose
    training rows hold a single class gets NULL metrics.
    """
    day = F.col(S.TIMESTAMP).cast("date")
    rows = error_label(typed.where(F.col(S.LATENCY).isNotNull() & F.col(S.TIMESTAMP).isNotNull())).select(
        S.PATH, S.STATUS, S.LATENCY, "label", F.date_sub(day, F.weekday(day)).alias("week_start")
    )
    spec = models.PRESETS["error_lr"]
    results = []
    with cached_log(spread_for_reuse(rows)) as rows:
        weeks = rows.groupBy("week_start").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("errors")
        )
        seen = errors = 0
        for week in weeks.orderBy("week_start").collect():
            if seen:
                found = {}
                if 0 < errors < seen:
                    fitted = models.fit(rows.where(F.col("week_start") < week["week_start"]), spec)
                    scored = fitted.score(rows.where(F.col("week_start") == week["week_start"]))
                    found = M.model_metrics(scored, spec.threshold)
                metrics = [found.get(name) for name in ("auc", "accuracy", "false_negatives")]
                results.append((week["week_start"], seen, week["n"], *metrics))
            seen += week["n"]
            errors += week["errors"]
    return typed.sparkSession.createDataFrame(results, BACKTEST_SCHEMA)


def report_log_folder(spark: SparkSession, folder: str, file_key: str = "source_file") -> DataFrame:
    """Traffic reports of a folder of raw CSV files that mixes both kinds of log.

    Rows ``(log, section, key, count, value)``: the traffic report of all web logs and
    that of all request logs.  Every file that is neither gives one row in section
    ``skipped_files`` with its number of lines, named by ``file_key``: its path, or a
    partition column of the folder layout.

    Both reports come from sums over one scan of the lines, as opening many small files
    takes longer than reading them.
    """
    found = scan_mixed_folder(spark, folder)
    sums = reliable_checkpoint(summary_state(found.both, ("log", *REQUEST_KEYS)))

    def report(log: str, with_method: bool) -> DataFrame:
        return report_from_partials(sums.where(F.col("log") == log), with_method).select(F.lit(log).alias("log"), "*")

    web, requests = report("web_log", False), report("request_log", True)
    skipped = found.skipped.select(
        F.lit(None).cast("string").alias("log"),
        F.lit("skipped_files").alias("section"),
        F.col(file_key).cast("string").alias("key"),
        F.col("lines").alias("count"),
        F.lit(None).cast("double").alias("value"),
    )
    return web.unionByName(requests).unionByName(skipped)
