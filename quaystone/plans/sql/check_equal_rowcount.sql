-- Stores whose sales and stock-movement row counts differ.
WITH s AS (SELECT store_id, count(*) AS n FROM retail_txns GROUP BY store_id),
     m AS (SELECT store_id, count(*) AS n FROM stock_moves GROUP BY store_id)
SELECT coalesce(s.store_id, m.store_id) AS store_id,
       coalesce(s.n, 0) AS sales_rows, coalesce(m.n, 0) AS move_rows,
       coalesce(s.n, 0) - coalesce(m.n, 0) AS difference
FROM s FULL OUTER JOIN m ON s.store_id IS NOT DISTINCT FROM m.store_id
WHERE coalesce(s.n, 0) <> coalesce(m.n, 0)
