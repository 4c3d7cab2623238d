-- Units received and sold per week from 2023-01-01 to 2024-12-31.
WITH weeks AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 7 DAY)) AS DATE) AS week
), sales AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, quantity, unit_price
  FROM (SELECT DISTINCT * FROM retail_txns WHERE transaction_id IS NOT NULL)
), moves AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, quantity_change
  FROM (SELECT DISTINCT * FROM stock_moves WHERE inventory_id IS NOT NULL AND quantity_change > 0)
), sold AS (
  SELECT week, sum(quantity) AS sold, sum(CAST(quantity AS BIGINT) * unit_price) AS revenue
  FROM weeks JOIN sales ON day >= week AND day < week + 7 AND day <= DATE '2024-12-31' GROUP BY week
), received AS (
  SELECT week, sum(quantity_change) AS received
  FROM weeks JOIN moves ON day >= week AND day < week + 7 AND day <= DATE '2024-12-31' GROUP BY week
)
SELECT week, CAST(coalesce(received, 0) AS BIGINT) AS received, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(received, 0) - coalesce(sold, 0) AS BIGINT) AS surplus,
       revenue / nullif(CAST(sold AS DOUBLE), 0) AS avg_price
FROM weeks LEFT JOIN sold USING (week) LEFT JOIN received USING (week)
