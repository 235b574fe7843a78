-- Share of failed transaction versions per capture day, type and currency.
SELECT date_partition, transaction_type, currency, COUNT(*) AS total_count,
       COUNT(*) FILTER (WHERE tx_status = 'failed') AS failed_count,
       CAST(COUNT(*) FILTER (WHERE tx_status = 'failed') AS DOUBLE) / COUNT(*) AS failed_share
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE')
GROUP BY date_partition, transaction_type, currency
