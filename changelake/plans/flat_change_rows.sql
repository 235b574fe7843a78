-- Deposit messages flattened to current columns, op and before_ columns.
SELECT kafka_partition, kafka_offset,
       CAST(CAST(json_extract_string(value, '$.after.id') AS DECIMAL(38, 6)) AS BIGINT) AS id,
       CAST(replace(json_extract_string(value, '$.after.event_timestamp'), '+00', '') AS TIMESTAMP) AS event_timestamp,
       json_extract_string(value, '$.after.user_id') AS user_id,
       CAST(json_extract_string(value, '$.after.amount') AS DOUBLE) AS amount,
       json_extract_string(value, '$.after.currency') AS currency,
       json_extract_string(value, '$.after.tx_status') AS tx_status,
       op,
       CAST(CAST(json_extract_string(value, '$.before.id') AS DECIMAL(38, 6)) AS BIGINT) AS before_id,
       CAST(replace(json_extract_string(value, '$.before.event_timestamp'), '+00', '') AS TIMESTAMP) AS before_event_timestamp,
       json_extract_string(value, '$.before.user_id') AS before_user_id,
       CAST(json_extract_string(value, '$.before.amount') AS DOUBLE) AS before_amount,
       json_extract_string(value, '$.before.currency') AS before_currency,
       json_extract_string(value, '$.before.tx_status') AS before_tx_status
FROM topic_envelopes
WHERE stream = 'deposit'
