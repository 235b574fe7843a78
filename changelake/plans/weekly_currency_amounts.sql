-- Completed amounts per Sunday-started week, currency and type.
SELECT CAST(date_partition - CAST(dayofweek(date_partition) AS INTEGER) AS DATE) AS week_start_date,
       currency, transaction_type, SUM(amount) AS amount_sum, COUNT(*) AS tx_count
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
GROUP BY 1, currency, transaction_type
