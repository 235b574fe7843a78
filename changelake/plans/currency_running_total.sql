-- Cumulative deposit amount per currency after each row, in event-time order.
WITH converted AS (
  SELECT id, event_timestamp, user_id, currency, tx_status, amount AS amount_text,
         TRY_CAST(event_timestamp AS TIMESTAMPTZ) AS t,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(trim(amount) AS DECIMAL(38, 18)) ELSE CAST(0 AS DECIMAL(38, 18)) END AS amount
  FROM deposit_source
)
SELECT id, event_timestamp, user_id, currency, amount,
       SUM(amount) OVER (PARTITION BY currency
                         ORDER BY t ASC NULLS LAST, id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                                  amount_text ASC NULLS FIRST, tx_status ASC NULLS FIRST,
                                  event_timestamp ASC NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM converted
