-- The staged sales table: every sale record with its time parsed.
SELECT transaction_id, product_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", quantity, unit_price, store_id
FROM retail_txns
