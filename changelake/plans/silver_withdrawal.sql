-- Silver withdrawal rows without the per-run audit columns.
SELECT _cdc_operation, _sequence, date_partition, id, amount, user_id, interface, currency,
       ts_event, tx_status
FROM transaction_changes
WHERE transaction_type = 'withdrawal'
