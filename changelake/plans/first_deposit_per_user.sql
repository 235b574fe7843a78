-- Each user's first completed deposit and deposit summary.
WITH deposits AS (
  SELECT * FROM transaction_changes
  WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
    AND transaction_type = 'deposit' AND user_id IS NOT NULL
), firsts AS (
  SELECT user_id, ts_event, currency, amount
  FROM deposits
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts_event, id, date_partition,
                                                            currency, amount) = 1
)
SELECT f.user_id, f.ts_event AS first_ts_event, f.currency AS first_currency,
       f.amount AS first_amount, s.deposit_rows, s.currencies
FROM firsts f JOIN (
  SELECT user_id, COUNT(*) AS deposit_rows, LIST(DISTINCT currency ORDER BY currency) AS currencies
  FROM deposits GROUP BY user_id) s ON s.user_id = f.user_id
