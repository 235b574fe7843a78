-- Sessions of app events with pauses of up to 30 minutes, with the transactions from the first event
-- to 30 minutes after the last.
WITH actions AS (
  SELECT stream, lsn, MIN(json_extract_string(after, '$.user_id')) AS user_id,
         MIN(TRY_CAST(replace(json_extract_string(after, '$.event_timestamp'), '+00', '') AS TIMESTAMP)) AS acted
  FROM landing_lines
  WHERE (stream IN ('event', 'deposit', 'withdrawals') AND op = 'c') OR (stream = 'event' AND op = 'r')
  GROUP BY stream, lsn
),
marked AS (
  SELECT user_id, acted, COALESCE(acted > LAG(acted) OVER (PARTITION BY user_id ORDER BY acted)
                                    + INTERVAL 30 MINUTE, true) AS opens
  FROM actions
  WHERE stream = 'event' AND user_id IS NOT NULL AND acted IS NOT NULL
),
numbered AS (
  SELECT user_id, acted, SUM(opens::INT) OVER (PARTITION BY user_id ORDER BY acted
                                            ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
),
spans AS (
  SELECT user_id, MIN(acted) AS session_start, MAX(acted) AS session_end, COUNT(*) AS events
  FROM numbered
  GROUP BY user_id, n
)
SELECT spans.user_id, session_start, session_end, events, COUNT(a.acted) AS transactions
FROM spans LEFT JOIN actions a
  ON a.stream <> 'event' AND a.user_id = spans.user_id
 AND a.acted BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
GROUP BY spans.user_id, session_start, session_end, events
