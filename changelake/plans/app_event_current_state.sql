-- app_event_source replayed into a table keyed by id: the last version by event time wins
-- (unreadable or NULL times apply last; ties go to the largest row).
SELECT id, event_timestamp, user_id, event_name, platform
FROM app_event_source
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY id
  ORDER BY (TRY_CAST(event_timestamp AS TIMESTAMPTZ) IS NULL) DESC,
           TRY_CAST(event_timestamp AS TIMESTAMPTZ) DESC NULLS LAST,
           event_timestamp DESC NULLS LAST, user_id DESC NULLS LAST, event_name DESC NULLS LAST, platform DESC NULLS LAST) = 1
