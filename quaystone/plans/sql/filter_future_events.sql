-- Sales at or before 2024-07-01 00:00:00.
SELECT transaction_id, product_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", quantity, unit_price, store_id
FROM retail_txns WHERE try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') <= TIMESTAMP '2024-07-01 00:00:00'
