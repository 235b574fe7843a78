-- Each deposit change's capture time beside the watermark when it arrived.
WITH w AS (
  SELECT kafka_partition, kafka_offset, ts,
         MAX(ts) OVER (PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark
  FROM topic_envelopes
  WHERE stream = 'deposit'
)
SELECT kafka_partition, kafka_offset, ts, watermark, COALESCE(ts <= watermark, false) AS is_late
FROM w
