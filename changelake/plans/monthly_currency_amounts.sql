-- Completed amounts, rows and users per capture month, currency and type.
SELECT CAST(date_trunc('month', date_partition) AS DATE) AS month_start, currency,
       transaction_type, SUM(amount) AS amount_sum, COUNT(*) AS tx_count,
       COUNT(DISTINCT user_id) AS users
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
GROUP BY 1, currency, transaction_type
