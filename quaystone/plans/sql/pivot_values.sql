-- Quantity sold per store, one column per product category.
WITH sales AS (SELECT DISTINCT * FROM retail_txns WHERE transaction_id IS NOT NULL),
tagged AS (
  SELECT s.store_id, s.quantity, p.category FROM sales s
  LEFT JOIN product_dim p ON s.product_id = p.product_id
)
SELECT store_id,
  CAST(coalesce(sum(CASE WHEN category = 'Grocery' THEN quantity ELSE 0 END), 0) AS BIGINT) AS "Grocery",
  CAST(coalesce(sum(CASE WHEN category = 'Apparel' THEN quantity ELSE 0 END), 0) AS BIGINT) AS "Apparel",
  CAST(coalesce(sum(CASE WHEN category = 'Electronics' THEN quantity ELSE 0 END), 0) AS BIGINT) AS "Electronics",
  CAST(coalesce(sum(CASE WHEN category = 'Home' THEN quantity ELSE 0 END), 0) AS BIGINT) AS "Home",
  CAST(coalesce(sum(CASE WHEN category = 'Toys' THEN quantity ELSE 0 END), 0) AS BIGINT) AS "Toys"
FROM tagged GROUP BY store_id
