-- Sale product ids missing from the product dimension.
SELECT product_id, count(*) AS n FROM retail_txns t
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = t.product_id)
GROUP BY product_id
