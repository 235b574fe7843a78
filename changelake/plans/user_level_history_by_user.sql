-- Type 2 history of user levels keyed by user alone.
WITH changes AS (
  SELECT user_id, _sequence, MIN(date_partition) AS date_partition,
         MIN(_cdc_operation) AS op, MIN(level) AS level, MIN(jurisdiction) AS jurisdiction,
         MIN(ts_event) AS ts_event
  FROM user_level_changes
  GROUP BY user_id, _sequence
)
SELECT date_partition, user_id, level, jurisdiction, ts_event, _sequence AS __START_AT,
       LEAD(_sequence) OVER (PARTITION BY user_id ORDER BY _sequence) AS __END_AT
FROM changes
QUALIFY op <> 'DELETE'
