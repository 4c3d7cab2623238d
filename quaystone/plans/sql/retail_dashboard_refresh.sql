-- The dashboard's monthly reports, stacked.
WITH fact AS (
  SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, location, category,
         CASE WHEN location LIKE '%,%' THEN trim(split_part(location, ',', 2)) END AS state_code,
         quantity, CAST(quantity AS BIGINT) * unit_price AS revenue
  FROM (SELECT DISTINCT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t
        FROM retail_txns WHERE transaction_id IS NOT NULL)
  JOIN product_dim USING (product_id) JOIN store_dim USING (store_id)
), dated AS (
  SELECT * FROM fact WHERE year IS NOT NULL
), quantities AS (
  SELECT year, month, location, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity
  FROM dated WHERE location IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(quantity) OVER (PARTITION BY location ORDER BY year, month) AS before FROM quantities
)
SELECT 'category_revenue' AS report, year, month, location, category, NULL AS state_code,
       round_even(avg(revenue), 0) AS value
FROM dated WHERE location IS NOT NULL AND category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'state_revenue', year, month, NULL, NULL, state_code, avg(revenue)
FROM dated WHERE state_code IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'location_revenue', year, month, location, NULL, NULL, avg(revenue)
FROM dated WHERE location IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'quantity', year, month, location, NULL, NULL, quantity FROM quantities
UNION ALL
SELECT 'quantity_change', year, month, location, NULL, NULL, (quantity - before) / nullif(before, 0)
FROM changes
