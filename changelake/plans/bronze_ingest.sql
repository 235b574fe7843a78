-- Bronze rows of the deposit, withdrawals and user level streams, without the per-run
-- audit columns: capture date and time, op, transaction text and the three JSON maps.
SELECT regexp_extract(file_name, '^landing/([^/]+)/', 1) AS stream,
       CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS date_partition,
       CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS ts_source_stream, op, transaction,
       CAST(CAST(before AS JSON) AS MAP(VARCHAR, VARCHAR)) AS before,
       CAST(CAST(after AS JSON) AS MAP(VARCHAR, VARCHAR)) AS after,
       CAST(CAST(source AS JSON) AS MAP(VARCHAR, VARCHAR)) AS source
FROM landing_records
WHERE regexp_extract(file_name, '^landing/([^/]+)/', 1) IN ('deposit', 'withdrawals', 'user_level')
