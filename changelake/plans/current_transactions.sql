-- Latest change per transaction type and id; deleted transactions are absent.
SELECT date_partition, id, amount, user_id, currency, ts_event, tx_status, interface,
       transaction_type
FROM transaction_changes
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_type, id
                           ORDER BY _sequence DESC, date_partition ASC) = 1
    AND _cdc_operation <> 'DELETE'
