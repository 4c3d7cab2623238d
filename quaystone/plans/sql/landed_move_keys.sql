-- (inventory id, movement time) of each landed movement, one row per pair.
SELECT DISTINCT inventory_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM stock_moves WHERE inventory_id IS NOT NULL
