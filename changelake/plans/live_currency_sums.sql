-- Created amounts per 10-minute capture window, currency and type; late messages ignored.
WITH w AS (
  SELECT stream, op, currency, amount, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
         MAX(ts) OVER (PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark
  FROM topic_envelopes
  WHERE stream IN ('deposit', 'withdrawals')
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, currency,
       CASE stream WHEN 'deposit' THEN 'deposit' ELSE 'withdrawal' END AS transaction_type,
       SUM(amount) AS hour_sum_amount
FROM w
WHERE op = 'c' AND NOT COALESCE(window_start + INTERVAL 10 MINUTE <= watermark, false)
GROUP BY window_start, currency, stream
