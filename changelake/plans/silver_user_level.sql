-- Silver user level rows without the per-run audit columns.
SELECT _cdc_operation, _sequence, date_partition, user_id, level, jurisdiction, ts_event
FROM user_level_changes
