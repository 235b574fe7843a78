-- Completed amounts per capture day, user, currency and transaction type.
SELECT date_partition, SUM(amount) AS amount_sum, user_id, currency, transaction_type
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
GROUP BY date_partition, user_id, currency, transaction_type
