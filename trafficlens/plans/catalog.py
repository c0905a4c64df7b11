"""Table-level jobs: each reads the log tables from a folder and runs one query.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file per table (``web_log.parquet``, ``request_log.parquet``,
``finished_requests.parquet``, ...), and returns a DataFrame.  Jobs that
write data (partitioned datasets, the CSV request log) use a fresh folder
under the session's checkpoint folder for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions import columns as C
from trafficlens.functions.typing import typed_log as type_log
from trafficlens.functions.typing import typing_errors as typing_report
from trafficlens.functions.urls import request_records as to_request_records
from trafficlens.operators import features as FE
from trafficlens.operators import metrics as M
from trafficlens.operators import models
from trafficlens.operators import monitoring as MO
from trafficlens.operators import outages
from trafficlens.operators import sql as Q
from trafficlens.operators import summaries as SU
from trafficlens.operators import templates, visitors, visits
from trafficlens.operators import windows as W
from trafficlens.plans import reports as R
from trafficlens.session import stored_compressed, work_dir
from trafficlens.sources import parquet_store as P
from trafficlens.sources.csv_logs import read_log_folder
from trafficlens.sources import request_log_sink as sink
from trafficlens.sources.synthetic import synthetic_web_log as make_synthetic


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def web_log(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "web_log")


def typed_web_log(spark, tables_dir, mode: str = "lenient") -> DataFrame:
    return type_log(web_log(spark, tables_dir), mode)


def typed_request_log(spark, tables_dir, mode: str = "lenient") -> DataFrame:
    return type_log(table(spark, tables_dir, "request_log"), mode)


# --- typing and validation ---------------------------------------------------

def typed_log(spark, tables_dir, mode: str = "lenient"):
    return typed_web_log(spark, tables_dir, mode)


def typing_errors(spark, tables_dir):
    return typing_report(web_log(spark, tables_dir))


# --- counts and scalars -------------------------------------------------------

def requests_by_path(spark, tables_dir):
    return SU.requests_by_path(web_log(spark, tables_dir))


def requests_by_status(spark, tables_dir):
    return SU.requests_by_status(typed_web_log(spark, tables_dir))


def requests_by_method(spark, tables_dir):
    return SU.requests_by_method(table(spark, tables_dir, "request_log"))


def requests_by_grade(spark, tables_dir):
    return SU.requests_by_grade(typed_web_log(spark, tables_dir))


def mean_latency(spark, tables_dir):
    return SU.mean_latency(typed_web_log(spark, tables_dir))


def error_rate(spark, tables_dir):
    return SU.error_rate(typed_web_log(spark, tables_dir))


def row_counts(spark, tables_dir):
    return SU.row_counts(typed_web_log(spark, tables_dir), 200)


def hourly_traffic(spark, tables_dir):
    return SU.hourly_traffic(typed_web_log(spark, tables_dir))


def error_rate_by_path(spark, tables_dir):
    return SU.error_rate_by_path(typed_web_log(spark, tables_dir))


def order_by_frequency(spark, tables_dir):
    """Requests per user, most frequent first: the frequency order on its own."""
    users = web_log(spark, tables_dir).groupBy(S.USER_ID).agg(F.count(F.lit(1)).alias("count"))
    return SU.order_by_frequency(users, S.USER_ID)


def order_by_keys(spark, tables_dir):
    """In-path latency ranks listed by path, then rank."""
    log = typed_web_log(spark, tables_dir)
    return SU.order_by_keys(W.latency_rank(log), S.PATH, "rank", rows=log.count())  # every request has one rank


def select_columns(spark, tables_dir):
    """The typed log narrowed to path, status and latency."""
    return SU.select_columns(typed_web_log(spark, tables_dir), [S.PATH, S.STATUS, S.LATENCY])


def cached_log(spark, tables_dir):
    return R.cached_figures(typed_web_log(spark, tables_dir), 200)


# --- SQL forms -------------------------------------------------------------------

def sql_requests_by_path(spark, tables_dir):
    return Q.sql_requests_by_path(web_log(spark, tables_dir))


def sql_requests_by_status(spark, tables_dir):
    return Q.sql_requests_by_status(typed_web_log(spark, tables_dir))


def sql_mean_latency(spark, tables_dir):
    return Q.sql_mean_latency(typed_web_log(spark, tables_dir))


def sql_error_rate(spark, tables_dir):
    return Q.sql_error_rate(typed_web_log(spark, tables_dir))


def log_view(spark, tables_dir):
    return Q.log_view(typed_web_log(spark, tables_dir), Q.DEFAULT_VIEW)


# --- row-level columns -----------------------------------------------------------

def error_label(spark, tables_dir):
    return C.error_label(typed_web_log(spark, tables_dir))


def hour_of_day(spark, tables_dir):
    return C.hour_of_day(typed_web_log(spark, tables_dir))


def latency_grade(spark, tables_dir):
    return C.latency_grade(typed_web_log(spark, tables_dir))


def grade_with_udf(spark, tables_dir):
    return C.grade_with_udf(typed_web_log(spark, tables_dir))


def filter_rows(spark, tables_dir):
    return C.filter_rows(typed_web_log(spark, tables_dir))


# --- windows -----------------------------------------------------------------------

def latency_rank(spark, tables_dir):
    return W.latency_rank(typed_web_log(spark, tables_dir))


def latency_top_n_per_path(spark, tables_dir):
    return W.latency_top_n_per_path(typed_web_log(spark, tables_dir), 3)


def latency_moving_average(spark, tables_dir):
    return W.latency_moving_average(typed_web_log(spark, tables_dir))


# --- operations --------------------------------------------------------------------

def error_bursts(spark, tables_dir):
    return MO.error_bursts(typed_web_log(spark, tables_dir), 5, 0.25)


def release_impact(spark, tables_dir, released_at: str = "2026-01-16T12:00:00"):
    return MO.release_impact(typed_web_log(spark, tables_dir), released_at)


def latency_percentiles_by_path(spark, tables_dir):
    return MO.latency_percentiles(MO.latency_sketches(typed_web_log(spark, tables_dir)))


def peak_concurrency(spark, tables_dir):
    return MO.peak_concurrency(table(spark, tables_dir, "finished_requests"))


def visitor_sessions(spark, tables_dir):
    return visits.visitor_sessions(typed_web_log(spark, tables_dir), 30)


def unique_visitors(spark, tables_dir):
    """The daily summaries are stored; all spans come from them."""
    daily = stored_compressed(visitors.daily_visitor_sketches(typed_web_log(spark, tables_dir)), "daily-visitors")
    return visitors.unique_visitors(daily)


def visitor_retention(spark, tables_dir):
    return visitors.visitor_retention(typed_web_log(spark, tables_dir))


def funnel_conversion(spark, tables_dir):
    return visitors.funnel_conversion(typed_web_log(spark, tables_dir))


def path_outages(spark, tables_dir):
    return outages.path_outages(typed_web_log(spark, tables_dir))


def seasonal_anomalies(spark, tables_dir):
    return MO.seasonal_anomalies(typed_web_log(spark, tables_dir))


def path_templates(spark, tables_dir):
    return templates.traffic_by_template(typed_web_log(spark, tables_dir))


# --- features ----------------------------------------------------------------------

def train_test_split(spark, tables_dir):
    return FE.train_test_split(web_log(spark, tables_dir))


def index_paths(spark, tables_dir):
    return FE.fit_path_index(web_log(spark, tables_dir)).mapping()


def assemble_features(spark, tables_dir):
    return FE.assemble_features(typed_web_log(spark, tables_dir))


def standardize_features(spark, tables_dir):
    return FE.standardize_features(FE.assemble_features(typed_web_log(spark, tables_dir)))


def class_weights(spark, tables_dir):
    return FE.class_weights(FE.labelled_log(typed_web_log(spark, tables_dir)))


def train_fitted_features(spark, tables_dir):
    spec = models.PRESETS["error_lr"]
    data = models.examples(typed_web_log(spark, tables_dir), spec)
    fitted = FE.FeaturePipeline.fit(data.where(F.col("split") == "train"), spec.features)
    test = data.where(F.col("split") == "test")
    return fitted.transform(test).select(S.REQUEST_ID, "path_index", "features")


def feature_pipeline(spark, tables_dir):
    """Numbering and scaling fitted on training rows, applied to every row."""
    spec = models.PRESETS["error_lr"]
    data = models.examples(typed_web_log(spark, tables_dir), spec)
    fitted = FE.FeaturePipeline.fit(data.where(F.col("split") == "train"), spec.features)
    return fitted.transform(data).select(S.REQUEST_ID, "split", "path_index", "features")


# --- clustering --------------------------------------------------------------------

def cluster_requests(spark, tables_dir):
    return models.cluster_requests(typed_web_log(spark, tables_dir), 3)


def cluster_summary(spark, tables_dir):
    summary, _ = R.clusters_small(typed_web_log(spark, tables_dir), 3, 0)
    return spark.createDataFrame(
        [tuple(r) for r in summary],
        "cluster int, count bigint, avg_response_time_ms double, max_response_time_ms int, min_response_time_ms int",
    )


def cluster_samples(spark, tables_dir):
    _, samples = R.clusters_small(typed_web_log(spark, tables_dir), 3, 10)
    return spark.createDataFrame(
        [tuple(r) for r in samples], "path string, status_code int, response_time_ms int, cluster int"
    )


def report_clusters(spark, tables_dir):
    return R.report_clusters(typed_web_log(spark, tables_dir), 3, 10)


# --- error models ---------------------------------------------------------------------

def _metrics_query(spark, tables_dir, preset):
    result, _ = R.evaluate(typed_web_log(spark, tables_dir), preset, 0)
    return R.metrics_frame(spark, [result])


def error_lr(spark, tables_dir):
    return _metrics_query(spark, tables_dir, "error_lr")


def error_lr_hourly(spark, tables_dir):
    return _metrics_query(spark, tables_dir, "error_lr_hourly")


def error_lr_weighted(spark, tables_dir):
    return _metrics_query(spark, tables_dir, "error_lr_weighted")


def error_gbt(spark, tables_dir):
    return _metrics_query(spark, tables_dir, "error_gbt")


def error_lr_threshold_compare(spark, tables_dir):
    return R.threshold_compare(typed_web_log(spark, tables_dir), (0.5, 0.3))


def _scored_test_value(spark, tables_dir, compute, schema):
    spec = models.PRESETS["error_lr"]
    with models.train_and_score(typed_web_log(spark, tables_dir), spec) as ev:
        value = compute(ev.scored_test)
    return spark.createDataFrame([(value,)], schema)


def roc_auc(spark, tables_dir):
    return _scored_test_value(spark, tables_dir, lambda s: M.bround4(M.exact_auc(s)), "auc double")


def roc_auc_binned(spark, tables_dir):
    return _scored_test_value(spark, tables_dir, lambda s: M.bround4(M.binned_auc(s, 1000)), "auc double")


def accuracy(spark, tables_dir):
    return _scored_test_value(
        spark, tables_dir, lambda s: M.bround4(M.confusion_counts(s)["accuracy"]), "accuracy double"
    )


def false_negatives(spark, tables_dir):
    return _scored_test_value(
        spark, tables_dir, lambda s: M.confusion_counts(s)["false_negatives"], "false_negatives bigint"
    )


def prediction_samples(spark, tables_dir):
    spec = models.PRESETS["error_lr"]
    with models.train_and_score(typed_web_log(spark, tables_dir), spec) as ev:
        rows = M.prediction_samples(ev.scored_test, 10).collect()
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "path string, status_code int, response_time_ms int, label double, prediction double",
    )


def score_error_model(spark, tables_dir):
    spec = models.PRESETS["error_lr"]
    data = models.examples(typed_web_log(spark, tables_dir), spec)
    fitted = models.fit(data.where(F.col("split") == "train"), spec)
    return fitted.score(data).select(S.REQUEST_ID, "path_index", "score", "prediction")


def report_lr(spark, tables_dir):
    return R.report_lr(typed_web_log(spark, tables_dir))


def report_lr_weighted(spark, tables_dir):
    return R.report_lr_weighted(typed_web_log(spark, tables_dir))


def report_gbt(spark, tables_dir):
    return R.report_gbt(typed_web_log(spark, tables_dir))


def report_model_comparison(spark, tables_dir):
    return R.report_model_comparison(typed_web_log(spark, tables_dir))


def backtest_error_model(spark, tables_dir):
    return R.backtest_error_model(typed_web_log(spark, tables_dir))


# --- reports ---------------------------------------------------------------------------

def report_traffic(spark, tables_dir, mode: str = "lenient"):
    """The traffic report; ``mode="strict"`` fails on any field that does not type."""
    return R.report_traffic(typed_web_log(spark, tables_dir, mode))


def report_requests(spark, tables_dir):
    return R.report_requests(typed_request_log(spark, tables_dir))


def report_traffic_sql(spark, tables_dir):
    return R.report_traffic_sql(typed_web_log(spark, tables_dir))


def report_traffic_cached(spark, tables_dir):
    return R.report_traffic_cached(typed_web_log(spark, tables_dir))


def report_windows(spark, tables_dir):
    return R.report_windows(typed_web_log(spark, tables_dir))


def report_grades(spark, tables_dir):
    return R.report_grades(typed_web_log(spark, tables_dir))


def report_grades_udf(spark, tables_dir):
    return R.report_grades(typed_web_log(spark, tables_dir), use_udf=True)


def report_partitions(spark, tables_dir):
    return R.report_partitions(typed_web_log(spark, tables_dir), work_dir(spark, "web-log-by-status"), 200)


# --- synthetic log, storage and ingestion -------------------------------------------

def synthetic_web_log(spark, tables_dir):
    """As many seeded rows as the web log has, so the job grows with it."""
    n = web_log(spark, tables_dir).count()
    return make_synthetic(spark, n, 42)


def write_partitioned(spark, tables_dir):
    path = work_dir(spark, "web-log-by-status")
    P.write_partitioned(typed_web_log(spark, tables_dir), path)
    return P.scan_parquet(spark, path, S.TYPED_WEB_LOG)


def request_log_to_parquet(spark, tables_dir):
    path = work_dir(spark, "request-log-by-status")
    P.write_partitioned(typed_request_log(spark, tables_dir), path)
    return P.scan_parquet(spark, path, S.TYPED_REQUEST_LOG)


def request_records(spark, tables_dir):
    return to_request_records(table(spark, tables_dir, "finished_requests"))


def ingest_finished_requests(spark, tables_dir, folder: str | None = None):
    """Convert finished requests to log lines, append them, read them back typed."""
    folder = folder or work_dir(spark, "request-log")
    records = to_request_records(table(spark, tables_dir, "finished_requests"))
    sink.append_request_log(records, folder)
    return type_log(read_log_folder(spark, folder, S.REQUEST_LOG_FIELDS))
