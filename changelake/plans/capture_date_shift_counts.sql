-- Fact rows whose business date differs from their capture date.
SELECT date_partition, transaction_type, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE CAST(ts_event AS DATE) <> date_partition) AS shifted_rows,
       CAST(MAX(date_diff('day', CAST(ts_event AS DATE), date_partition)) AS INTEGER) AS max_shift_days
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE')
GROUP BY date_partition, transaction_type
