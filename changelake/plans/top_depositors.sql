-- Ten users with the largest completed deposit totals per currency.
WITH totals AS (
  SELECT currency, user_id, SUM(amount) AS total_amount
  FROM transaction_changes
  WHERE _cdc_operation IN ('INSERT', 'UPDATE') AND tx_status = 'complete'
    AND transaction_type = 'deposit'
  GROUP BY currency, user_id
)
SELECT currency, CAST(rnk AS INTEGER) AS rank, user_id, total_amount
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY currency
                                   ORDER BY total_amount DESC, user_id ASC) AS rnk
      FROM totals) ranked
WHERE rnk <= 10
