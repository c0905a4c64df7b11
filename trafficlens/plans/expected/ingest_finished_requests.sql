WITH parsed AS (
  SELECT *,
         regexp_matches(url, '(?s)^[Hh][Tt][Tt][Pp][Ss]?://(\[[0-9A-Fa-f:.]+\]|[A-Za-z0-9]([A-Za-z0-9.\-]*[A-Za-z0-9])?)(:([0-9]{1,5}))?([/?#].*)?$') AS is_absolute,
         regexp_extract(url, '(?s)^[Hh][Tt][Tt][Pp][Ss]?://(\[[0-9A-Fa-f:.]+\]|[A-Za-z0-9]([A-Za-z0-9.\-]*[A-Za-z0-9])?)(:([0-9]{1,5}))?([/?#].*)?$', 4) AS port,
         regexp_extract(url, '(?s)^[Hh][Tt][Tt][Pp][Ss]?://(\[[0-9A-Fa-f:.]+\]|[A-Za-z0-9]([A-Za-z0-9.\-]*[A-Za-z0-9])?)(:([0-9]{1,5}))?([/?#].*)?$', 5) AS rest
  FROM finished_requests
)
SELECT
       date_trunc('second', ended_at) AS timestamp,
       method,
       CASE WHEN is_absolute AND (port = '' OR CAST(port AS INTEGER) <= 65535)
              THEN COALESCE(NULLIF(regexp_extract(rest, '(?s)^([^?#]*)', 1), ''), '/')
            WHEN regexp_matches(url, '(?s)^/([^/]|$)') THEN regexp_extract(url, '(?s)^([^?#]*)', 1)
       END AS path,
       status_code,
       CAST(round_even(CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1000.0, 0) AS INTEGER) AS response_time_ms
FROM parsed
