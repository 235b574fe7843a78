-- Users per level and jurisdiction at the end of each capture day, by brute force over days.
WITH changes AS (
  SELECT user_id, _sequence, MIN(date_partition) AS day, MIN(_cdc_operation) AS op,
         MIN(level) AS level, MIN(jurisdiction) AS jurisdiction
  FROM user_level_changes
  GROUP BY user_id, _sequence
), days AS (
  SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS as_of_date
  FROM changes
), states AS (
  SELECT d.as_of_date, c.*
  FROM days d JOIN changes c ON c.day <= d.as_of_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.as_of_date, c.user_id ORDER BY c._sequence DESC) = 1
)
SELECT as_of_date, level, jurisdiction, COUNT(*) AS users
FROM states
WHERE op <> 'DELETE'
GROUP BY as_of_date, level, jurisdiction
