-- Sale ids whose predecessor is not one less.
WITH v AS (
  SELECT DISTINCT CAST(substr(transaction_id, 2) AS BIGINT) AS value FROM retail_txns
  WHERE regexp_full_match(transaction_id, 'T[0-9]+')
), p AS (SELECT value, lag(value) OVER (ORDER BY value) AS previous FROM v)
SELECT value, previous FROM p WHERE previous IS NOT NULL AND previous <> value - 1
