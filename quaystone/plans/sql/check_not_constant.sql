-- Stores that only ever sold one product.
SELECT store_id, min(product_id) AS product_id FROM retail_txns GROUP BY store_id
HAVING count(DISTINCT product_id) = 1
