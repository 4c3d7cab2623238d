WITH periods AS (
  SELECT product_id, unit_price, min(t) AS first_sale, max(t) AS last_sale
  FROM (SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM retail_txns)
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND unit_price IS NOT NULL AND t IS NOT NULL
  GROUP BY ALL
)
SELECT a.product_id, a.unit_price, a.first_sale, a.last_sale, count(*) AS overlaps
FROM periods a JOIN periods b
  ON a.product_id = b.product_id AND a.unit_price <> b.unit_price
 AND a.first_sale <= b.last_sale AND b.first_sale <= a.last_sale
GROUP BY ALL
