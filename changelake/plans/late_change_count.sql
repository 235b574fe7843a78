-- Changes per topic and capture day that the 10-minute live sums drop as late.
WITH w AS (
  SELECT topic, ts, time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
         MAX(ts) OVER (PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark
  FROM topic_envelopes
)
SELECT topic, CAST(ts AS DATE) AS capture_date,
       COUNT(*) FILTER (WHERE window_end <= watermark) AS late_rows, COUNT(*) AS total_rows
FROM w
GROUP BY topic, CAST(ts AS DATE)
