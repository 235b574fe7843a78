-- Users with open level versions in two or more jurisdictions.
WITH changes AS (
  SELECT user_id, jurisdiction, _sequence, MIN(_cdc_operation) AS op
  FROM user_level_changes
  GROUP BY user_id, jurisdiction, _sequence
), versions AS (
  SELECT user_id, jurisdiction, _sequence AS start_at,
         LEAD(_sequence) OVER (PARTITION BY user_id, jurisdiction ORDER BY _sequence) AS end_at, op
  FROM changes
)
SELECT user_id, LIST(DISTINCT jurisdiction ORDER BY jurisdiction) AS open_jurisdictions,
       CAST(COUNT(DISTINCT jurisdiction) AS INTEGER) AS open_count, MAX(start_at) AS latest_start
FROM versions
WHERE op <> 'DELETE' AND end_at IS NULL
GROUP BY user_id
HAVING COUNT(DISTINCT jurisdiction) >= 2
