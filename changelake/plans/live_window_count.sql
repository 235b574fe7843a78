-- Deposit messages per 10-second capture window, late messages not counted.
WITH w AS (
  SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
         MAX(ts) OVER (PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark
  FROM topic_envelopes
  WHERE stream = 'deposit'
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, COUNT(*) AS cnt
FROM w
WHERE NOT COALESCE(window_start + INTERVAL 10 SECOND <= watermark, false)
GROUP BY window_start
