-- Type 2 history of user levels with validity in log sequence and in capture time.
WITH changes AS (
  SELECT json_extract_string(image, '$.user_id') AS user_id,
         json_extract_string(image, '$.jurisdiction') AS jurisdiction, lsn,
         MIN(op) AS op, MIN(date_partition) AS date_partition, MIN(ts_capture) AS captured,
         MIN(CAST(CAST(json_extract_string(image, '$.level') AS DECIMAL(38, 6)) AS INTEGER)) AS level,
         MIN(CAST(replace(json_extract_string(image, '$.event_timestamp'), '+00', '') AS TIMESTAMP)) AS ts_event
  FROM landing_lines
  WHERE stream = 'user_level'
  GROUP BY ALL
)
SELECT date_partition, user_id, level, jurisdiction, ts_event, lsn AS __START_AT,
       LEAD(lsn) OVER versions AS __END_AT, captured AS valid_from,
       LEAD(captured) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY user_id, jurisdiction ORDER BY lsn)
QUALIFY op <> 'd'
