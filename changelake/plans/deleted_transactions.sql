-- Deleted transactions with their last image.
SELECT transaction_type, id, _sequence AS delete_sequence, MIN(date_partition) AS date_partition,
       MIN(amount) AS amount, MIN(user_id) AS user_id, MIN(currency) AS currency,
       MIN(tx_status) AS tx_status
FROM transaction_changes
WHERE _cdc_operation = 'DELETE'
GROUP BY transaction_type, id, _sequence
