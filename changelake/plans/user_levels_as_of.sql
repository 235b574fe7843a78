-- Each user's level from changes captured at or before 2024-01-16 00:00:00 UTC.
WITH changes AS (
  SELECT DISTINCT
         CASE WHEN op IN ('r', 'c') THEN 'INSERT' WHEN op = 'u' THEN 'UPDATE'
              WHEN op = 'd' THEN 'DELETE' END AS _cdc_operation,
         lsn AS _sequence,
         json_extract_string(image, '$.user_id') AS user_id,
         CAST(CAST(json_extract_string(image, '$.level') AS DECIMAL(38, 6)) AS INTEGER) AS level,
         json_extract_string(image, '$.jurisdiction') AS jurisdiction,
         CAST(replace(json_extract_string(image, '$.event_timestamp'), '+00', '') AS TIMESTAMP) AS ts_event
  FROM landing_lines
  WHERE stream = 'user_level' AND ts_capture <= TIMESTAMP '2024-01-16 00:00:00'
)
SELECT user_id, level, jurisdiction, ts_event, _sequence
FROM changes
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY _sequence DESC) = 1
    AND _cdc_operation <> 'DELETE'
