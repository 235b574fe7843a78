-- Replay tick and overall position of every source row.
WITH r AS (
  SELECT 'deposit' AS source_table, 0 AS k, CAST(id AS VARCHAR) AS row_key, event_timestamp FROM deposit_source
  UNION ALL SELECT 'event', 1, CAST(id AS VARCHAR), event_timestamp FROM app_event_source
  UNION ALL SELECT 'user_level', 2, user_id, event_timestamp FROM user_level_source
  UNION ALL SELECT 'withdrawals', 3, CAST(id AS VARCHAR), event_timestamp FROM withdrawal_source
), ticks AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_table
                               ORDER BY TRY_CAST(event_timestamp AS TIMESTAMPTZ) ASC NULLS LAST,
                                        row_key, event_timestamp) AS tick
  FROM r
)
SELECT source_table, row_key, event_timestamp, tick,
       ROW_NUMBER() OVER (ORDER BY tick, k) AS position
FROM ticks
