-- Each reader's active groups on 2024-01-15 and what they may see.
WITH g AS (
  SELECT lower(trim(principal)) AS principal,
         LIST(DISTINCT group_name ORDER BY group_name) FILTER (
           WHERE granted_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
             AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-01-15 00:00:00+00')) AS groups
  FROM access_grants
  GROUP BY 1
)
SELECT principal, COALESCE(groups, []) AS groups,
       list_contains(COALESCE(groups, []), 'ledger_owners') AS sees_all_rows,
       list_contains(COALESCE(groups, []), 'ledger_owners') AS sees_currency,
       list_contains(COALESCE(groups, []), 'pii_readers') AS sees_user_id
FROM g
