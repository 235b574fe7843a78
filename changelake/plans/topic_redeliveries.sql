-- Messages delivered again after an earlier copy of the same change in the same topic.
WITH ordered AS (
  SELECT topic, kafka_partition, kafka_offset, lsn, kafka_ts, ts_ms,
         FIRST_VALUE(kafka_ts) OVER w AS first_kafka_ts,
         FIRST_VALUE(ts_ms) OVER w AS first_ts_ms,
         ROW_NUMBER() OVER w AS copy_number
  FROM topic_envelopes
  WINDOW w AS (PARTITION BY topic, lsn ORDER BY kafka_ts, kafka_partition, kafka_offset)
)
SELECT topic, kafka_partition, kafka_offset, lsn, kafka_ts, first_kafka_ts,
       ts_ms IS DISTINCT FROM first_ts_ms AS restamped
FROM ordered
WHERE copy_number > 1
