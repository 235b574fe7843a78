-- Silver transaction changes of the deposit and withdrawals streams, computed from the
-- landed lines with plain SQL: typed, de-duplicated, negative amounts dropped.
-- Used by the reference queries of the reports built on the transaction fact.
WITH lines AS (
  SELECT regexp_extract(file_name, '^landing/([^/]+)/', 1) AS stream,
         op,
         CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS date_partition,
         CASE WHEN op = 'd' THEN before ELSE after END AS image,
         source
  FROM landing_records
)
SELECT DISTINCT
       CASE stream WHEN 'deposit' THEN 'deposit' ELSE 'withdrawal' END AS transaction_type,
       CASE WHEN op IN ('r', 'c') THEN 'INSERT' WHEN op = 'u' THEN 'UPDATE'
            WHEN op = 'd' THEN 'DELETE' END AS _cdc_operation,
       CAST(json_extract_string(source, '$.lsn') AS BIGINT) AS _sequence,
       date_partition,
       CAST(CAST(json_extract_string(image, '$.id') AS DECIMAL(38, 6)) AS BIGINT) AS id,
       CAST(json_extract_string(image, '$.amount') AS DECIMAL(38, 18)) AS amount,
       json_extract_string(image, '$.user_id') AS user_id,
       json_extract_string(image, '$.interface') AS interface,
       json_extract_string(image, '$.currency') AS currency,
       CAST(replace(json_extract_string(image, '$.event_timestamp'), '+00', '') AS TIMESTAMP) AS ts_event,
       json_extract_string(image, '$.tx_status') AS tx_status
FROM lines
WHERE stream IN ('deposit', 'withdrawals')
  AND CAST(json_extract_string(image, '$.amount') AS DECIMAL(38, 18)) >= 0
