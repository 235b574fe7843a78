-- Status changes between consecutive versions of a transaction.
WITH changes AS (
  SELECT transaction_type, id, _sequence, MIN(date_partition) AS date_partition,
         MIN(_cdc_operation) AS op, MIN(tx_status) AS tx_status
  FROM transaction_changes
  GROUP BY transaction_type, id, _sequence
), versions AS (
  SELECT *, LAG(tx_status) OVER (PARTITION BY transaction_type, id ORDER BY _sequence) AS from_status
  FROM changes
  WHERE op <> 'DELETE'
)
SELECT date_partition, transaction_type, from_status, tx_status AS to_status,
       COUNT(*) AS transitions
FROM versions
WHERE from_status IS NOT NULL AND from_status <> tx_status
GROUP BY date_partition, transaction_type, from_status, tx_status
