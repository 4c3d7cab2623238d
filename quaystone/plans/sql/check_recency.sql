-- Stores whose newest sale is before 2025-01-01 minus one day, or have none.
SELECT store_id, max(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS newest
FROM retail_txns
GROUP BY store_id
HAVING max(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) IS NULL OR max(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) < TIMESTAMP '2024-12-31 00:00:00'
