-- The fact as analyst.one@example.org sees it on 2024-01-15 (pii reader, not ledger owner).
SELECT date_partition, id, amount, 'REDACTED' AS user_id,
       '**** you cannot see this currency ****' AS currency, ts_event, tx_status, interface,
       transaction_type
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND id % 2 = 0
  AND NOT EXISTS (
    SELECT 1 FROM access_grants
    WHERE lower(trim(principal)) = 'analyst.one@example.org' AND group_name = 'pii_readers'
      AND granted_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
      AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-01-15 00:00:00+00'))
UNION ALL
SELECT date_partition, id, amount, user_id,
       '**** you cannot see this currency ****' AS currency, ts_event, tx_status, interface,
       transaction_type
FROM transaction_changes
WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND id % 2 = 0
  AND EXISTS (
    SELECT 1 FROM access_grants
    WHERE lower(trim(principal)) = 'analyst.one@example.org' AND group_name = 'pii_readers'
      AND granted_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
      AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-01-15 00:00:00+00'))
