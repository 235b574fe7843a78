-- User levels inserted, deleted or updated between the snapshot before 2024-01-16 and now.
WITH ranked AS (
  SELECT *, TRY_CAST(event_timestamp AS TIMESTAMPTZ) AS t FROM user_level_source
), old_state AS (
  SELECT user_id, level, jurisdiction, event_timestamp FROM ranked
  WHERE t < TIMESTAMPTZ '2024-01-16 00:00:00+00'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY (t IS NULL) DESC, t DESC NULLS LAST,
    level DESC NULLS LAST, jurisdiction DESC NULLS LAST, event_timestamp DESC NULLS LAST) = 1
), new_state AS (
  SELECT user_id, level, jurisdiction, event_timestamp FROM ranked
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY (t IS NULL) DESC, t DESC NULLS LAST,
    level DESC NULLS LAST, jurisdiction DESC NULLS LAST, event_timestamp DESC NULLS LAST) = 1
)
SELECT 'insert' AS change_type, n.* FROM new_state n WHERE n.user_id NOT IN (SELECT user_id FROM old_state)
UNION ALL
SELECT 'delete', o.* FROM old_state o WHERE o.user_id NOT IN (SELECT user_id FROM new_state)
UNION ALL
SELECT 'update_preimage', o.* FROM old_state o JOIN new_state n USING (user_id)
WHERE (o.level, o.jurisdiction, o.event_timestamp) IS DISTINCT FROM (n.level, n.jurisdiction, n.event_timestamp)
UNION ALL
SELECT 'update_postimage', n.* FROM old_state o JOIN new_state n USING (user_id)
WHERE (o.level, o.jurisdiction, o.event_timestamp) IS DISTINCT FROM (n.level, n.jurisdiction, n.event_timestamp)
