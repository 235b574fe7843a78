-- Transactions whose current amount or currency differs from their first inserted version.
WITH current_rows AS (
  SELECT *
  FROM transaction_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_type, id
                             ORDER BY _sequence DESC, date_partition ASC) = 1
      AND _cdc_operation <> 'DELETE'
),
first_rows AS (
  SELECT transaction_type, id, amount AS first_amount, currency AS first_currency
  FROM transaction_changes
  WHERE _cdc_operation = 'INSERT'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_type, id ORDER BY _sequence) = 1
)
SELECT date_partition, transaction_type, id, first_amount, amount AS current_amount,
       first_currency, currency AS current_currency
FROM current_rows JOIN first_rows USING (transaction_type, id)
WHERE amount <> first_amount OR currency <> first_currency
