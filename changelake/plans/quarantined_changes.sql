-- Landed lines that break a bronze or silver rule, with the names of the rules.
WITH typed AS (
  SELECT regexp_extract(file_name, '^landing/([^/]+)/', 1) AS stream, *,
         CASE WHEN op = 'd' THEN before ELSE after END AS image,
         TRY_CAST(json_extract_string(source, '$.lsn') AS BIGINT) AS lsn,
         TRY_CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS captured
  FROM landing_records
),
fields AS (
  SELECT *, TRY_CAST(TRY_CAST(image->>'$.id' AS DECIMAL(38, 6)) AS BIGINT) AS id,
         TRY_CAST(image->>'$.amount' AS DECIMAL(38, 18)) AS amount,
         TRY_CAST(image->>'$.level' AS DECIMAL(38, 6)) AS level,
         TRY_CAST(replace(image->>'$.event_timestamp', '+00', '') AS TIMESTAMP) AS event_time,
         image->>'$.user_id' AS user_id, image->>'$.currency' AS currency,
         image->>'$.tx_status' AS tx_status, image->>'$.interface' AS interface,
         image->>'$.jurisdiction' AS jurisdiction
  FROM typed
),
checked AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN NOT COALESCE(op IN ('r', 'c', 'u', 'd'), false) THEN 'has_valid_cdc_op' END,
    CASE WHEN op IS NULL OR lsn IS NULL OR captured IS NULL OR event_time IS NULL OR user_id IS NULL
           OR (stream = 'user_level' AND (level IS NULL OR jurisdiction IS NULL))
           OR (stream <> 'user_level' AND (id IS NULL OR amount IS NULL OR currency IS NULL
                                           OR tx_status IS NULL))
           OR (stream = 'withdrawals' AND interface IS NULL) THEN 'is_not_null' END,
    CASE WHEN stream <> 'user_level' AND NOT COALESCE(amount >= 0, false) THEN 'has_valid_amount' END,
    CASE WHEN stream <> 'user_level' AND NOT COALESCE(tx_status IN ('complete', 'failed'), false)
         THEN 'has_valid_tx_status' END,
    CASE WHEN stream = 'withdrawals' AND NOT COALESCE(interface IN ('app', 'web'), false)
         THEN 'has_valid_interface' END], lambda rule: rule IS NOT NULL)) AS broken_rules
  FROM fields
  WHERE stream IN ('deposit', 'withdrawals', 'user_level')
)
SELECT stream, file_name, op, ts, transaction, before, after, source, broken_rules,
       broken_rules <> ['has_valid_amount'] AS halts_run
FROM checked
WHERE len(broken_rules) > 0
