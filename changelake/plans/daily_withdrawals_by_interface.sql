-- Completed withdrawal amounts and counts per day, interface and currency.
SELECT date_partition, interface, currency, SUM(amount) AS amount_sum, COUNT(*) AS tx_count
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
  AND transaction_type = 'withdrawal'
GROUP BY date_partition, interface, currency
