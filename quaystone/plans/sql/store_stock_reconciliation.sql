-- Monthly sales and stock movements of every known store.
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), sales AS (
  SELECT store_id, CAST(date_trunc('month', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
         sum(quantity) AS units, sum(CAST(quantity AS BIGINT) * unit_price) AS revenue
  FROM (SELECT DISTINCT * FROM retail_txns WHERE transaction_id IS NOT NULL) GROUP BY ALL
), moves AS (
  SELECT store_id, CAST(date_trunc('month', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
         sum(greatest(quantity_change, 0)) AS inbound, -sum(least(quantity_change, 0)) AS outbound
  FROM (SELECT DISTINCT * FROM stock_moves WHERE inventory_id IS NOT NULL AND quantity_change IS NOT NULL)
  GROUP BY ALL
), filled AS (
  SELECT st.store_id, m.month, CAST(coalesce(units, 0) AS BIGINT) AS units,
         CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, CAST(coalesce(inbound, 0) AS BIGINT) AS inbound,
         CAST(coalesce(outbound, 0) AS BIGINT) AS outbound
  FROM store_dim st CROSS JOIN months m
  LEFT JOIN sales s ON s.store_id = st.store_id AND s.month = m.month
  LEFT JOIN moves v ON v.store_id = st.store_id AND v.month = m.month
)
SELECT *, outbound - units AS unexplained, revenue / nullif(CAST(units AS DOUBLE), 0) AS avg_price
FROM filled
