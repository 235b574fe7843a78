-- Inserted and updated transaction versions, one row per silver row.
SELECT date_partition, id, amount, user_id, currency, ts_event, tx_status, interface,
       transaction_type
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE')
