-- Movements present only in stock_moves or only among those derived from sales.
WITH moves AS (
  SELECT DISTINCT product_id, store_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", quantity_change FROM stock_moves
), derived AS (
  SELECT DISTINCT product_id, store_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", -quantity AS quantity_change
  FROM retail_txns WHERE transaction_id IS NOT NULL
)
(SELECT *, 'moves' AS side FROM moves EXCEPT SELECT *, 'moves' FROM derived)
UNION ALL
(SELECT *, 'derived' AS side FROM derived EXCEPT SELECT *, 'derived' FROM moves)
