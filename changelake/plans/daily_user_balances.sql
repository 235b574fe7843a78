-- Closing balance per user and currency on every day that changed it: each day's state of
-- every transaction is picked from all changes dated that day or earlier.
WITH changes AS (
  SELECT transaction_type, id, _sequence, MIN(date_partition) AS day, MIN(_cdc_operation) AS op,
         MIN(user_id) AS user_id, MIN(currency) AS currency, MIN(amount) AS amount,
         MIN(tx_status) AS tx_status
  FROM transaction_changes
  GROUP BY transaction_type, id, _sequence
),
days AS (SELECT DISTINCT day AS balance_date FROM changes),
states AS (
  SELECT balance_date, changes.*
  FROM days JOIN changes ON day <= balance_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY balance_date, transaction_type, id
                             ORDER BY _sequence DESC) = 1
),
sums AS (
  SELECT balance_date, user_id, currency,
         SUM(CASE transaction_type WHEN 'deposit' THEN amount ELSE -amount END) AS balance
  FROM states
  WHERE op <> 'DELETE' AND tx_status = 'complete'
  GROUP BY balance_date, user_id, currency
),
closing AS (
  SELECT balance_date, user_id, currency, COALESCE(balance, 0) AS balance
  FROM days CROSS JOIN (SELECT DISTINCT user_id, currency FROM changes)
  LEFT JOIN sums USING (balance_date, user_id, currency)
)
SELECT balance_date, user_id, currency, balance
FROM closing
QUALIFY balance <> COALESCE(LAG(balance) OVER (PARTITION BY user_id, currency
                                               ORDER BY balance_date), 0)
