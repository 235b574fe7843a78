-- Message, tombstone, offset and key statistics per topic partition.
SELECT topic, kafka_partition, COUNT(*) AS messages, COUNT(*) FILTER (WHERE value IS NULL) AS tombstones,
       MIN(kafka_offset) AS min_offset, MAX(kafka_offset) AS max_offset,
       COUNT(DISTINCT msg_key) AS distinct_keys, MAX(kafka_ts) AS last_append
FROM topic_messages
GROUP BY topic, kafka_partition
