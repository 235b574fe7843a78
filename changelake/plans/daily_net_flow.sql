-- Completed deposits minus withdrawals per capture day and currency, current state.
WITH current_rows AS (
  SELECT *
  FROM transaction_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_type, id
                             ORDER BY _sequence DESC, date_partition ASC) = 1
      AND _cdc_operation <> 'DELETE'
)
SELECT date_partition, currency,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS deposited,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS withdrawn,
       COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'deposit'), 0)
         - COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS net_flow
FROM current_rows
WHERE tx_status = 'complete'
GROUP BY date_partition, currency
