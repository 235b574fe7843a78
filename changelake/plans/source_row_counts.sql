-- Distinct keys of each source table.
SELECT 'deposit' AS source_table, COUNT(DISTINCT id) AS row_count FROM deposit_source
UNION ALL SELECT 'event', COUNT(DISTINCT id) FROM app_event_source
UNION ALL SELECT 'user_level', COUNT(DISTINCT user_id) FROM user_level_source
UNION ALL SELECT 'withdrawals', COUNT(DISTINCT id) FROM withdrawal_source
