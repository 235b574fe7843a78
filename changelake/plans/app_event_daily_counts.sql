-- Landed app events per capture day, name and platform, one event per lsn.
WITH events AS (
  SELECT lsn, arg_min(date_partition, ts_capture) AS date_partition,
         arg_min(json_extract_string(after, '$.event_name'), ts_capture) AS event_name,
         arg_min(json_extract_string(after, '$.platform'), ts_capture) AS platform,
         arg_min(json_extract_string(after, '$.user_id'), ts_capture) AS user_id
  FROM landing_lines
  WHERE stream = 'event' AND op IN ('c', 'r', 'u')
  GROUP BY lsn
)
SELECT date_partition, event_name, platform, COUNT(DISTINCT lsn) AS events,
       COUNT(DISTINCT user_id) AS users
FROM events
GROUP BY date_partition, event_name, platform
