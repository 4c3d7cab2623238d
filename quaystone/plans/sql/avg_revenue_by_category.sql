-- Mean revenue by year, month, location and category, rounded half to even.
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
)
SELECT year, month, location, category, round_even(avg(revenue), 0) AS revenue_avg
FROM fact
WHERE year IS NOT NULL AND month IS NOT NULL AND location IS NOT NULL AND category IS NOT NULL
GROUP BY year, month, location, category
