-- Completed amounts by the level and jurisdiction in force at each transaction change.
WITH changes AS (
  SELECT user_id, _sequence, MIN(date_partition) AS date_partition, MIN(_cdc_operation) AS op,
         MIN(level) AS level, MIN(jurisdiction) AS jurisdiction
  FROM user_level_changes
  GROUP BY user_id, _sequence
), versions AS (
  SELECT user_id, level, jurisdiction, _sequence AS start_at,
         LEAD(_sequence) OVER (PARTITION BY user_id ORDER BY _sequence) AS end_at, op
  FROM changes
  QUALIFY op <> 'DELETE'
), tx AS (
  SELECT * FROM transaction_changes
  WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
)
SELECT tx.date_partition, v.level, v.jurisdiction, tx.transaction_type, tx.currency,
       SUM(tx.amount) AS amount_sum, COUNT(*) AS tx_count
FROM tx LEFT JOIN versions v
  ON v.user_id = tx.user_id AND v.start_at <= tx._sequence
 AND (v.end_at IS NULL OR v.end_at > tx._sequence)
GROUP BY tx.date_partition, v.level, v.jurisdiction, tx.transaction_type, tx.currency
