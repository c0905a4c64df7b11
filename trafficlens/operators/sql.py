"""SQL forms of the summaries, over a log bound under a name.

Each statement receives its log through ``spark.sql(text, log=df)``, which
binds the DataFrame for that one statement only: concurrent callers cannot
clobber each other's input, unlike a shared session view.  :func:`log_view`
registers a named view for users who want to write their own SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Requests per exact path text, NULL path as its own group.
REQUESTS_BY_PATH_SQL = """
SELECT path, COUNT(*) AS count
FROM {log}
GROUP BY path
ORDER BY count DESC, path ASC NULLS LAST
"""

# Requests per typed status code, NULL status as its own group.
REQUESTS_BY_STATUS_SQL = """
SELECT status_code, COUNT(*) AS count
FROM {log}
GROUP BY status_code
ORDER BY count DESC, status_code ASC NULLS LAST
"""

# Mean of the non-NULL latencies as an exact sum over a count.
MEAN_LATENCY_SQL = """
SELECT try_divide(SUM(response_time_ms), COUNT(response_time_ms)) AS average_response_time_ms
FROM {log}
"""

# Error rows (status 400 or more) over all rows; NULL status is not an error.
ERROR_RATE_SQL = """
SELECT try_divide(SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END), COUNT(*)) AS error_rate
FROM {log}
"""

# The whole traffic report as one long table from one GROUPING SETS pass.
# The total grouping set becomes the two scalar rows; an empty log has no
# total group, so the last branch adds NULL scalars when no row exists.
TRAFFIC_REPORT_SQL = """
WITH groups AS (
  SELECT
    CASE WHEN GROUPING(path) = 0 THEN 'requests_by_path'
         WHEN GROUPING(status_code) = 0 THEN 'requests_by_status_code'
         ELSE 'total' END AS section,
    CASE WHEN GROUPING(path) = 0 THEN path
         ELSE CAST(status_code AS STRING) END AS key,
    COUNT(*) AS count,
    SUM(response_time_ms) AS lat_sum,
    COUNT(response_time_ms) AS lat_n,
    SUM(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) AS errors
  FROM {log}
  GROUP BY GROUPING SETS ((path), (status_code), ())
),
report AS (
  SELECT r.section, r.key, r.count, r.value
  FROM groups
  LATERAL VIEW inline(
    CASE WHEN section = 'total' THEN array(
        named_struct('section', 'average_response_time', 'key', CAST(NULL AS STRING),
                     'count', CAST(NULL AS BIGINT), 'value', CAST(try_divide(lat_sum, lat_n) AS DOUBLE)),
        named_struct('section', 'error_rate', 'key', CAST(NULL AS STRING),
                     'count', CAST(NULL AS BIGINT), 'value', CAST(try_divide(errors, count) AS DOUBLE)))
    ELSE array(named_struct('section', section, 'key', key, 'count', count, 'value', CAST(NULL AS DOUBLE)))
    END) r AS section, key, count, value
  UNION ALL
  SELECT section, CAST(NULL AS STRING), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
  FROM VALUES ('average_response_time'), ('error_rate') AS scalars(section)
  WHERE NOT EXISTS (SELECT 1 FROM {log})
)
SELECT * FROM report
ORDER BY
  CASE section WHEN 'requests_by_path' THEN 1 WHEN 'requests_by_status_code' THEN 2
               WHEN 'average_response_time' THEN 3 ELSE 4 END,
  count DESC NULLS LAST, key ASC NULLS LAST
"""

DEFAULT_VIEW = "web_logs"


def run_sql(text: str, log: DataFrame) -> DataFrame:
    """Run one statement with ``log`` bound as ``{log}`` for that statement."""
    return log.sparkSession.sql(text, log=log)


def log_view(typed: DataFrame, name: str = DEFAULT_VIEW) -> DataFrame:
    """Bind ``typed`` under ``name`` for SQL and return ``SELECT *`` of it.

    Binding a second log under the same name replaces the first; other
    names are untouched.
    """
    spark = typed.sparkSession
    typed.createOrReplaceTempView(name)
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})


def sql_requests_by_path(log: DataFrame) -> DataFrame:
    return run_sql(REQUESTS_BY_PATH_SQL, log)


def sql_requests_by_status(typed: DataFrame) -> DataFrame:
    return run_sql(REQUESTS_BY_STATUS_SQL, typed)


def sql_mean_latency(typed: DataFrame) -> DataFrame:
    return run_sql(MEAN_LATENCY_SQL, typed)


def sql_error_rate(typed: DataFrame) -> DataFrame:
    return run_sql(ERROR_RATE_SQL, typed)


def sql_traffic_report(typed: DataFrame) -> DataFrame:
    """The traffic report ``(section, key, count, value)`` through SQL."""
    return run_sql(TRAFFIC_REPORT_SQL, typed)
