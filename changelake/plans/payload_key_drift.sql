-- Keys carried by each stream's row images, with line counts and first and last dates.
WITH keyed AS (
  SELECT stream, date_partition, UNNEST(json_keys(COALESCE(after, before))) AS key_name
  FROM landing_lines
)
SELECT stream, key_name, COUNT(*) AS lines, MIN(date_partition) AS first_date,
       MAX(date_partition) AS last_date
FROM keyed
GROUP BY stream, key_name
