-- A hashed key per distinct (transaction id, timestamp text) pair: the MD5 of
-- the JSON array of the two values.
SELECT transaction_id, "timestamp", md5(CAST(to_json([transaction_id, "timestamp"]) AS VARCHAR)) AS sale_key
FROM (SELECT DISTINCT transaction_id, "timestamp" FROM retail_txns)
