-- Live changes captured more than 10 minutes after their event time, per stream and day.
WITH changes AS (
  SELECT stream, lsn, ts_capture,
         MIN(CAST(replace(json_extract_string(after, '$.event_timestamp'), '+00', '') AS TIMESTAMP)) AS event_ts
  FROM landing_lines
  WHERE stream IN ('deposit', 'withdrawals', 'user_level') AND op IN ('c', 'u')
  GROUP BY stream, lsn, ts_capture
), lags AS (
  SELECT stream, CAST(ts_capture AS DATE) AS date_partition,
         (epoch_us(ts_capture) - epoch_us(event_ts)) / 1e6 AS lag
  FROM changes WHERE event_ts IS NOT NULL
)
SELECT stream, date_partition, COUNT(*) AS changes, COUNT(*) FILTER (WHERE lag > 600) AS breaches,
       CAST(COUNT(*) FILTER (WHERE lag > 600) AS DOUBLE) / COUNT(*) AS breach_share,
       MAX(lag) AS max_lag_seconds
FROM lags
GROUP BY stream, date_partition
