-- Distinct sales with an id, joined to their product and store.
WITH sales AS (
  SELECT DISTINCT transaction_id, product_id, "timestamp", quantity, unit_price, store_id
  FROM retail_txns WHERE transaction_id IS NOT NULL
)
SELECT s.transaction_id, s.quantity, s.unit_price,
       try_strptime(s."timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       p.name, p.category, st.location, st.size, st.manager
FROM sales s
JOIN product_dim p ON s.product_id = p.product_id
JOIN store_dim st ON s.store_id = st.store_id
