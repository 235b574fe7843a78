-- Days within the fact's capture range without a fact row of a type.
WITH fact AS (
  SELECT date_partition, transaction_type FROM transaction_changes
  WHERE _cdc_operation IN ('INSERT', 'UPDATE')
), days AS (
  SELECT CAST(UNNEST(generate_series(MIN(date_partition), MAX(date_partition), INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM fact
), slots AS (
  SELECT full_date, t.transaction_type FROM days, (VALUES ('deposit'), ('withdrawal')) t(transaction_type)
)
SELECT full_date, transaction_type, dayname(full_date) AS day_name
FROM slots
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.date_partition = slots.full_date
                                         AND f.transaction_type = slots.transaction_type)
