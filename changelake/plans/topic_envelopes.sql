-- Non-tombstone topic messages with their stream, capture time, op, lsn and after image.
-- The amount is cut from the JSON text so that none of its digits pass through a double.
SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value,
       regexp_extract(topic, '([^.]+)$', 1) AS stream,
       json_extract_string(value, '$.op') AS op,
       CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS ts_ms,
       CAST(epoch_ms(CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)) AS TIMESTAMP) AS ts,
       CAST(json_extract_string(value, '$.source.lsn') AS BIGINT) AS lsn,
       json_extract_string(value, '$.after.currency') AS currency,
       CAST(NULLIF(regexp_extract(value, '"after":\{[^}]*"amount":(-?[0-9.]+)', 1), '') AS DECIMAL(38, 18)) AS amount,
       json_extract_string(value, '$.after.event_timestamp') AS event_timestamp,
       json_extract(value, '$.after') AS after_json
FROM topic_messages
WHERE value IS NOT NULL
