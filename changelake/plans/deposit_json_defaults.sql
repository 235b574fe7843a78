-- Deposit rows through a JSON round trip with defaults (every key is present, so NULLs stay).
SELECT id, user_id,
       CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(trim(amount) AS DECIMAL(38, 18)) ELSE CAST(0 AS DECIMAL(38, 18)) END AS amount,
       currency
FROM deposit_source
