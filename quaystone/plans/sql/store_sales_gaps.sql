-- Pairs of neighbouring sale days of a store with days missing between them.
WITH days AS (
  SELECT DISTINCT store_id, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM retail_txns WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL
), pairs AS (
  SELECT store_id, lag(day) OVER (PARTITION BY store_id ORDER BY day) AS last_day, day AS next_day
  FROM days WHERE day IS NOT NULL
)
SELECT store_id, last_day, next_day, CAST(next_day - last_day - 1 AS INTEGER) AS missing_days
FROM pairs WHERE next_day - last_day > 1
