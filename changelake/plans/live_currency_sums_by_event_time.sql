-- Created amounts per 10-minute window of business time, currency and type; late messages ignored.
WITH timed AS (
  SELECT *, TRY_CAST(replace(event_timestamp, '+00', '') AS TIMESTAMP) AS event_time
  FROM topic_envelopes
  WHERE stream IN ('deposit', 'withdrawals')
),
w AS (
  SELECT stream, op, currency, amount, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
         MAX(event_time) OVER (PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 SECOND AS watermark
  FROM timed
  WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, currency,
       CASE stream WHEN 'deposit' THEN 'deposit' ELSE 'withdrawal' END AS transaction_type,
       SUM(amount) AS amount_sum
FROM w
WHERE op = 'c' AND NOT COALESCE(window_start + INTERVAL 10 MINUTE <= watermark, false)
GROUP BY window_start, currency, stream
