-- Landed lines with their stream, capture time and date, change image and log sequence.
SELECT regexp_extract(file_name, '^landing/([^/]+)/', 1) AS stream,
       op,
       CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS ts_capture,
       CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS date_partition,
       CASE WHEN op = 'd' THEN before ELSE after END AS image,
       before, after, source,
       CAST(json_extract_string(source, '$.lsn') AS BIGINT) AS lsn
FROM landing_records
