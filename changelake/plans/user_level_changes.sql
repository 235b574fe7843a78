-- Typed, de-duplicated user level changes (the silver user level table without audit columns).
SELECT DISTINCT
       CASE WHEN op IN ('r', 'c') THEN 'INSERT' WHEN op = 'u' THEN 'UPDATE'
            WHEN op = 'd' THEN 'DELETE' END AS _cdc_operation,
       lsn AS _sequence,
       date_partition,
       json_extract_string(image, '$.user_id') AS user_id,
       CAST(CAST(json_extract_string(image, '$.level') AS DECIMAL(38, 6)) AS INTEGER) AS level,
       json_extract_string(image, '$.jurisdiction') AS jurisdiction,
       CAST(replace(json_extract_string(image, '$.event_timestamp'), '+00', '') AS TIMESTAMP) AS ts_event
FROM landing_lines
WHERE stream = 'user_level'
