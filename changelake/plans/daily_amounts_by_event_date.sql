-- Completed amounts per business event date, user, currency and type.
SELECT CAST(ts_event AS DATE) AS event_date, SUM(amount) AS amount_sum, user_id, currency,
       transaction_type
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
GROUP BY CAST(ts_event AS DATE), user_id, currency, transaction_type
