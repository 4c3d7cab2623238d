-- Quantity per store and day over 2023-01-01..2024-12-31, zero on quiet days.
WITH sales AS (
  SELECT DISTINCT * FROM retail_txns WHERE transaction_id IS NOT NULL
), daily AS (
  SELECT store_id, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date, sum(quantity) AS q FROM sales
  WHERE CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), days AS (
  SELECT CAST(d AS DATE) AS sale_date
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
)
SELECT s.store_id, days.sale_date, CAST(coalesce(daily.q, 0) AS BIGINT) AS quantity
FROM store_dim s CROSS JOIN days
LEFT JOIN daily ON daily.store_id = s.store_id AND daily.sale_date = days.sale_date
