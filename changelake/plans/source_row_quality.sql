-- Repeated lines, missing users and unusable amounts in the transaction source files.
WITH rows_of AS (
  SELECT 'deposit' AS source_table, id, event_timestamp, user_id, amount, currency, tx_status,
         NULL AS interface FROM deposit_source
  UNION ALL
  SELECT 'withdrawals', id, event_timestamp, user_id, amount, currency, tx_status, interface
  FROM withdrawal_source
), marked AS (
  SELECT *, amount IS NULL OR trim(amount) = '' AS blank,
         regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS valid
  FROM rows_of
)
SELECT source_table, COUNT(*) AS rows,
       COUNT(*) - COUNT(DISTINCT (id, event_timestamp, user_id, amount, currency, tx_status, interface)) AS repeated_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
       COUNT(*) FILTER (WHERE blank) AS blank_amount,
       COUNT(*) FILTER (WHERE NOT blank AND NOT valid) AS invalid_amount,
       COUNT(*) FILTER (WHERE NOT blank AND valid AND TRY_CAST(trim(amount) AS DECIMAL(38, 18)) < 0) AS negative_amount,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND amount <> trim(amount)) AS padded_amount,
       COUNT(*) FILTER (WHERE currency IS NOT NULL AND currency <> lower(currency)) AS upper_currency
FROM marked
GROUP BY source_table
