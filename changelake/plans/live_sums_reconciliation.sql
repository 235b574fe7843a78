-- Created amounts per capture day, type and currency, split by lateness and by redelivery.
WITH w AS (
  SELECT stream, op, currency, amount, ts,
         COALESCE(time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE
                  <= MAX(ts) OVER (arrivals ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 2 SECOND, false) AS late,
         lsn IS NOT NULL AND ROW_NUMBER() OVER (PARTITION BY topic, lsn ORDER BY kafka_ts, kafka_partition,
                                                kafka_offset) > 1 AS repeated
  FROM topic_envelopes
  WHERE stream IN ('deposit', 'withdrawals')
  WINDOW arrivals AS (PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset)
)
SELECT CAST(ts AS DATE) AS capture_date,
       CASE stream WHEN 'deposit' THEN 'deposit' ELSE 'withdrawal' END AS transaction_type, currency,
       COALESCE(SUM(amount) FILTER (WHERE NOT late), 0) AS live_amount,
       COALESCE(SUM(amount) FILTER (WHERE late), 0) AS late_amount,
       COALESCE(SUM(amount) FILTER (WHERE repeated), 0) AS repeat_amount,
       COALESCE(SUM(amount) FILTER (WHERE NOT repeated), 0) AS change_amount,
       COUNT(*) FILTER (WHERE late) AS late_rows, COUNT(*) FILTER (WHERE repeated) AS repeat_rows
FROM w
WHERE op = 'c'
GROUP BY capture_date, stream, currency
