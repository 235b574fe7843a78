-- Total amount per user as DOUBLE over every deposit row.
SELECT user_id, SUM(TRY_CAST(trim(amount) AS DOUBLE)) AS total_amount
FROM deposit_source
GROUP BY user_id
