-- user_level_source replayed into a table keyed by user_id: the last version by event time wins
-- (unreadable or NULL times apply last; ties go to the largest row).
SELECT user_id, level, jurisdiction, event_timestamp
FROM user_level_source
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY user_id
  ORDER BY (TRY_CAST(event_timestamp AS TIMESTAMPTZ) IS NULL) DESC,
           TRY_CAST(event_timestamp AS TIMESTAMPTZ) DESC NULLS LAST,
           level DESC NULLS LAST, jurisdiction DESC NULLS LAST, event_timestamp DESC NULLS LAST) = 1
