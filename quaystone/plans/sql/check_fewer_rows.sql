-- Stores whose stock movements are not strictly fewer than their sales rows.
WITH s AS (SELECT store_id, count(*) AS n FROM retail_txns GROUP BY store_id),
     m AS (SELECT store_id, count(*) AS n FROM stock_moves GROUP BY store_id)
SELECT coalesce(m.store_id, s.store_id) AS store_id,
       coalesce(m.n, 0) AS move_rows, coalesce(s.n, 0) AS sales_rows
FROM s FULL OUTER JOIN m ON s.store_id IS NOT DISTINCT FROM m.store_id
WHERE coalesce(m.n, 0) >= coalesce(s.n, 0)
