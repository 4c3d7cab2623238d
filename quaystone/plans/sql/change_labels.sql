-- Arrow label and color of each location's monthly quantity change.
WITH sales AS (
  SELECT DISTINCT transaction_id, product_id, "timestamp", quantity, unit_price, store_id
  FROM retail_txns WHERE transaction_id IS NOT NULL
), view AS (
  SELECT s.transaction_id, s.quantity, s.unit_price,
         try_strptime(s."timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
         p.name, p.category, st.location, st.size, st.manager
  FROM sales s
  JOIN product_dim p ON s.product_id = p.product_id
  JOIN store_dim st ON s.store_id = st.store_id
), fact AS (
  SELECT *,
         CAST(year("timestamp") AS INTEGER) AS year,
         CAST(month("timestamp") AS INTEGER) AS month,
         monthname("timestamp") AS month_name,
         CAST(quantity AS BIGINT) * CAST(unit_price AS BIGINT) AS revenue,
         CASE WHEN location LIKE '%,%' THEN trim(split_part(location, ',', 2)) END AS state_code
  FROM view
), monthly AS (
  SELECT year, month, location, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM fact
  WHERE year IS NOT NULL AND month IS NOT NULL AND location IS NOT NULL
  GROUP BY year, month, location
), lagged AS (
  SELECT location, year, month, quantity,
         lag(quantity) OVER (PARTITION BY location ORDER BY year, month) AS prev_quantity
  FROM monthly
), changes AS (
  SELECT location, year, month,
         CASE WHEN prev_quantity IS NULL OR prev_quantity = 0 THEN NULL
              ELSE CAST(quantity - prev_quantity AS DOUBLE) / prev_quantity END AS pct_change
  FROM lagged
)
SELECT location, year, month, pct_change,
       CASE WHEN pct_change > 0 THEN '↑ ' || printf('%.2f', abs(pct_change)) || '%'
            WHEN pct_change < 0 THEN '↓ ' || printf('%.2f', abs(pct_change)) || '%'
            ELSE '-' END AS label,
       CASE WHEN pct_change > 0 THEN 'green' WHEN pct_change < 0 THEN 'red' ELSE 'white' END AS color
FROM changes
