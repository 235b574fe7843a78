-- Daily amounts as analyst.one@example.org sees them (currency masked: not a ledger owner).
SELECT date_partition, SUM(amount) AS amount_sum, user_id,
       '**** you cannot see this currency ****' AS currency, transaction_type
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
GROUP BY date_partition, user_id, currency, transaction_type
