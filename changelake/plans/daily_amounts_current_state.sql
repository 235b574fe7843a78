-- Completed amounts per day, user, currency and type, each transaction in its current state.
SELECT date_partition, SUM(amount) AS amount_sum, user_id, currency, transaction_type
FROM (
  SELECT *
  FROM transaction_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_type, id
                             ORDER BY _sequence DESC, date_partition ASC) = 1
      AND _cdc_operation <> 'DELETE'
) current_rows
WHERE tx_status = 'complete'
GROUP BY date_partition, user_id, currency, transaction_type
