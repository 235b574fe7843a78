-- Type 2 history of transaction versions keyed by type and id.
WITH changes AS (
  SELECT transaction_type, id, _sequence, MIN(date_partition) AS date_partition,
         MIN(_cdc_operation) AS op, MIN(amount) AS amount, MIN(user_id) AS user_id,
         MIN(currency) AS currency, MIN(ts_event) AS ts_event, MIN(tx_status) AS tx_status,
         MIN(interface) AS interface
  FROM transaction_changes
  GROUP BY transaction_type, id, _sequence
)
SELECT date_partition, id, amount, user_id, currency, ts_event, tx_status, interface,
       transaction_type, _sequence AS __START_AT,
       LEAD(_sequence) OVER (PARTITION BY transaction_type, id ORDER BY _sequence) AS __END_AT
FROM changes
QUALIFY op <> 'DELETE'
