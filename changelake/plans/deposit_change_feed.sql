-- Deposits inserted, deleted or updated between the snapshot before 2024-01-16 and now.
WITH ranked AS (
  SELECT *, TRY_CAST(event_timestamp AS TIMESTAMPTZ) AS t FROM deposit_source
), old_state AS (
  SELECT id, event_timestamp, user_id, amount, currency, tx_status FROM ranked
  WHERE t < TIMESTAMPTZ '2024-01-16 00:00:00+00'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY (t IS NULL) DESC, t DESC NULLS LAST,
    event_timestamp DESC NULLS LAST, user_id DESC NULLS LAST, amount DESC NULLS LAST,
    currency DESC NULLS LAST, tx_status DESC NULLS LAST) = 1
), new_state AS (
  SELECT id, event_timestamp, user_id, amount, currency, tx_status FROM ranked
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY (t IS NULL) DESC, t DESC NULLS LAST,
    event_timestamp DESC NULLS LAST, user_id DESC NULLS LAST, amount DESC NULLS LAST,
    currency DESC NULLS LAST, tx_status DESC NULLS LAST) = 1
)
SELECT 'insert' AS change_type, n.* FROM new_state n WHERE n.id NOT IN (SELECT id FROM old_state)
UNION ALL
SELECT 'delete', o.* FROM old_state o WHERE o.id NOT IN (SELECT id FROM new_state)
UNION ALL
SELECT 'update_preimage', o.* FROM old_state o JOIN new_state n USING (id)
WHERE (o.event_timestamp, o.user_id, o.amount, o.currency, o.tx_status)
      IS DISTINCT FROM (n.event_timestamp, n.user_id, n.amount, n.currency, n.tx_status)
UNION ALL
SELECT 'update_postimage', n.* FROM old_state o JOIN new_state n USING (id)
WHERE (o.event_timestamp, o.user_id, o.amount, o.currency, o.tx_status)
      IS DISTINCT FROM (n.event_timestamp, n.user_id, n.amount, n.currency, n.tx_status)
