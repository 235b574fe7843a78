-- Deposit messages with a typed after image and business event time.
SELECT kafka_partition, kafka_offset, op, ts_ms,
       CAST(json_extract(value, '$.source') AS MAP(VARCHAR, VARCHAR)) AS source,
       TRY_CAST(json_extract(value, '$.transaction') AS MAP(VARCHAR, VARCHAR)) AS transaction,
       CAST(CAST(json_extract_string(value, '$.after.id') AS DECIMAL(38, 6)) AS BIGINT) AS id,
       event_timestamp,
       json_extract_string(value, '$.after.user_id') AS user_id,
       currency, amount,
       CAST(replace(event_timestamp, '+00', '') AS TIMESTAMP) AS event_time
FROM topic_envelopes
WHERE stream = 'deposit'
